SELECT * FROM cve_triples
