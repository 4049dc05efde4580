-- The rows and products that are in one feed only or in both.
SELECT 'cve_rows_not_in_dict' AS metric, count(*) AS cnt
FROM cpe_mentions ANTI JOIN cpe_dictionary USING (product)
UNION ALL
SELECT 'dict_rows_not_in_cve', count(*) FROM cpe_dictionary ANTI JOIN cpe_mentions USING (product)
UNION ALL
SELECT 'cve_rows_in_dict', count(*) FROM cpe_mentions SEMI JOIN cpe_dictionary USING (product)
UNION ALL
SELECT 'dict_rows_in_cve', count(*) FROM cpe_dictionary SEMI JOIN cpe_mentions USING (product)
UNION ALL
SELECT 'cve_products_not_in_dict', count(*) FROM cve_triples ANTI JOIN dict_triples USING (product)
UNION ALL
SELECT 'dict_products_not_in_cve', count(*) FROM dict_triples ANTI JOIN cve_triples USING (product)
