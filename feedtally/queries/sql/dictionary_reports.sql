WITH lines AS (
    SELECT 'group_by_part' AS report, row_number() OVER (ORDER BY count(*) DESC, part) AS line_no,
           [part, count(*)::VARCHAR] AS cells
    FROM dict_triples GROUP BY part
    UNION ALL
    SELECT 'group_by_part_vendor', row_number() OVER (ORDER BY count(*) DESC, part, vendor),
           [part, vendor, count(*)::VARCHAR]
    FROM dict_triples GROUP BY part, vendor
    UNION ALL
    SELECT 'part_vendor_product', row_number() OVER (ORDER BY part, vendor, product),
           [part, vendor, product]
    FROM dict_triples
)
SELECT report, line_no, array_to_string(list_transform(cells, lambda cell:
    if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
), ',') AS line
FROM lines
