WITH listed AS (
    SELECT product, min(seen_at) AS first_listed_at FROM logged_names WHERE feed = 'dict' GROUP BY ALL
)
SELECT product, min(seen_at) AS first_mention_at, first_listed_at,
       (timezone('UTC', first_listed_at)::DATE - timezone('UTC', min(seen_at))::DATE)::INTEGER
           AS lag_days,
       count(*) FILTER (first_listed_at IS NULL OR seen_at < first_listed_at) AS early_mentions
FROM logged_names LEFT JOIN listed USING (product)
WHERE feed = 'cve' AND seen_at IS NOT NULL GROUP BY product, first_listed_at
