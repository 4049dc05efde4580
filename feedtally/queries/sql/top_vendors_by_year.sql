WITH counted AS (
    SELECT feed_year, vendor, count(DISTINCT cve_id) AS cves,
           count(DISTINCT (part, product)) AS products
    FROM current_mentions GROUP BY ALL
)
SELECT c.feed_year,
       (row_number() OVER (PARTITION BY c.feed_year ORDER BY c.cves DESC, c.vendor))::INTEGER AS place,
       c.vendor, c.cves, c.products, coalesce(p.cves, 0) AS previous_cves
FROM counted c LEFT JOIN counted p ON p.vendor = c.vendor AND p.feed_year = c.feed_year - 1
QUALIFY place <= 10
