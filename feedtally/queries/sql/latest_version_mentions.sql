WITH numbered AS (
    SELECT DISTINCT source, part, vendor, product, version, sort_key
    FROM both_names JOIN version_keys USING (version)
), newest AS (
    SELECT * FROM numbered WHERE source = 'cve'
    QUALIFY row_number() OVER (
        PARTITION BY part, vendor, product ORDER BY sort_key DESC, version DESC
    ) = 1
)
SELECT part, vendor, product, last(d.version ORDER BY d.sort_key, d.version) AS latest_version,
       m.version AS latest_mentioned,
       if(m.version IS NULL, NULL, count(*) FILTER (d.sort_key > m.sort_key)) AS newer_versions
FROM numbered d LEFT JOIN newest m USING (part, vendor, product)
WHERE d.source = 'dict' GROUP BY part, vendor, product, m.version
