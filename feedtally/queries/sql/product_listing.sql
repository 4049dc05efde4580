SELECT * FROM cve_triples ORDER BY ALL
