-- The lines of the three reports on mentioned products.
SELECT 'group_by_part' AS report, row_number() OVER (ORDER BY count(*) DESC, part) AS line_no,
       concat_ws(',', part, count(*)) AS line
FROM cve_triples GROUP BY part
UNION ALL
SELECT 'group_by_part_vendor', row_number() OVER (ORDER BY count(*) DESC, part, vendor),
       concat_ws(',', part, vendor, count(*))
FROM cve_triples GROUP BY part, vendor
UNION ALL
SELECT 'part_vendor_product', row_number() OVER (ORDER BY part, vendor, product),
       concat_ws(',', part, vendor, product)
FROM cve_triples
