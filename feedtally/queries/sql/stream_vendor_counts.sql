SELECT part, vendor, count(DISTINCT product) AS cnt, count(*) AS mentions,
       max(seen_at) AS last_seen_at
FROM logged_names WHERE feed = 'cve' GROUP BY ALL
