-- The rows of both name tables.
SELECT 'dict' AS source, * FROM cpe_dictionary
UNION ALL
SELECT 'cve', * FROM cpe_mentions
