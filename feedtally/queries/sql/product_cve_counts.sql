WITH per_cve AS (
    SELECT part, vendor, product, cve_id, base_score, published_at, bool_or(vulnerable) AS affected
    FROM current_mentions GROUP BY ALL
)
SELECT part, vendor, product, count(*) AS cves, count(*) FILTER (affected) AS vulnerable_cves,
       max(base_score) FILTER (affected) AS max_score,
       avg(base_score) FILTER (affected) AS mean_score,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM per_cve GROUP BY ALL
