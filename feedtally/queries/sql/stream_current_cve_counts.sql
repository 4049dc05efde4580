SELECT part, vendor, count(DISTINCT cve_id) AS cves, count(DISTINCT product) AS products
FROM current_mentions GROUP BY ALL
