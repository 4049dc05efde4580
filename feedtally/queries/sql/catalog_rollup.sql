SELECT source, ['vendor', 'part', 'total'][grouping(part) + grouping(vendor) + 1] AS level,
       part, vendor, count(*) AS row_count, count(DISTINCT vendor) AS vendor_count,
       count(DISTINCT (part, vendor, product)) AS product_count,
       count(DISTINCT (part, vendor, product, version)) AS version_count
FROM both_names GROUP BY source, ROLLUP (part, vendor)
