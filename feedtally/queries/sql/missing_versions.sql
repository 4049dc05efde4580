WITH known AS (
    SELECT part, vendor, product,
           count(DISTINCT version) FILTER (version NOT IN ('*', '-', '')) AS listed_versions
    FROM cpe_dictionary GROUP BY ALL
)
SELECT part, vendor, product, version, count(*) AS mentions, listed_versions
FROM cpe_mentions ANTI JOIN cpe_dictionary USING (part, vendor, product, version)
JOIN known USING (part, vendor, product)
WHERE version NOT IN ('*', '-', '') GROUP BY ALL
