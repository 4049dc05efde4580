SELECT vendor, count(*) AS unlisted_products
FROM cve_triples ANTI JOIN cpe_dictionary USING (product) GROUP BY ALL
