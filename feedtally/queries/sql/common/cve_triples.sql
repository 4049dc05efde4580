-- The distinct mentioned products.
SELECT DISTINCT part, vendor, product FROM cpe_mentions
