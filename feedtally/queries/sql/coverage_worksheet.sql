SELECT * FROM product_metrics
UNION ALL
SELECT * FROM overlap_metrics
