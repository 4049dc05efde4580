SELECT * FROM product_metrics
