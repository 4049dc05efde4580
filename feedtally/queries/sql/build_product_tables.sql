SELECT 'tbl_cpe_dict' AS table_name, * FROM dict_triples
UNION ALL
SELECT 'tbl_cpe_cve', * FROM cve_triples
