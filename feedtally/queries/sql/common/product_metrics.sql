-- The number of distinct products in each feed.
SELECT 'dict_products' AS metric, count(*) AS cnt FROM dict_triples
UNION ALL
SELECT 'cve_products', count(*) FROM cve_triples
