-- Every numeric version or bound, with a key that sorts as the version does.
SELECT version, list_transform(
    string_split(regexp_replace(version, '(\.0+)+$', ''), '.'),
    lambda digits: {'size': length(ltrim(digits, '0')), 'digits': ltrim(digits, '0')}
) AS sort_key
FROM (
    SELECT version FROM both_names
    UNION
    SELECT unnest([start_including, start_excluding, end_including, end_excluding])
    FROM node_matches
    UNION
    SELECT split_part(uri, ':', 6) FROM node_matches
)
WHERE regexp_full_match(version, '[0-9]+(\.[0-9]+)*')
