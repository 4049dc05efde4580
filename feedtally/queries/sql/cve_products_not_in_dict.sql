SELECT * FROM cve_triples ANTI JOIN cpe_dictionary USING (product)
