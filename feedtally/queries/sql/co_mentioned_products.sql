WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS cves
    FROM (SELECT DISTINCT cve_id, product FROM current_mentions)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_cves,
       a.cves AS cves_a, b.cves AS cves_b, count(*) / (a.cves + b.cves - count(*)) AS jaccard
FROM named a JOIN named b ON a.cve_id = b.cve_id AND a.product < b.product
GROUP BY a.product, b.product, a.cves, b.cves HAVING count(*) >= 2
