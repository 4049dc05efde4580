WITH bounds AS (
    SELECT cve_id, node_path, match_pos, part, vendor, product, bound, version
    FROM current_mentions
    UNPIVOT (version FOR bound IN (start_including, start_excluding, end_including, end_excluding))
    WHERE vulnerable
), listed AS (
    SELECT DISTINCT part, vendor, product, version, sort_key
    FROM cpe_dictionary JOIN version_keys USING (version)
)
SELECT DISTINCT cve_id, part, vendor, product, d.version
FROM (SELECT * FROM bounds LEFT JOIN version_keys USING (version)) b
JOIN listed d USING (part, vendor, product)
GROUP BY cve_id, node_path, match_pos, part, vendor, product, d.version
HAVING bool_and(b.sort_key IS NOT NULL AND CASE bound
    WHEN 'start_including' THEN d.sort_key >= b.sort_key
    WHEN 'start_excluding' THEN d.sort_key > b.sort_key
    WHEN 'end_including' THEN d.sort_key <= b.sort_key
    ELSE d.sort_key < b.sort_key END)
