SELECT name_id, rule, feed
FROM standard_tokens, LATERAL (VALUES
    ('null_name', uri IS NULL),
    ('prefix', NOT starts_with(uri, 'cpe:2.3:')),
    ('token_count', len(t) <> 13),
    ('part', uri IS NOT NULL AND coalesce(t[3], '') NOT IN ('a', 'o', 'h')),
    ('empty_field', list_contains(t, '')),
    ('upper_case', regexp_matches(uri, '[A-Z]')),
    ('white_space', regexp_matches(uri, '[ \t\r\n]')),
    ('non_ascii', regexp_matches(uri, '[^\x00-\x7F]'))
) AS rules(rule, broken)
WHERE broken
