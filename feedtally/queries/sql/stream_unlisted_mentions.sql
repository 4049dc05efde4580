SELECT DISTINCT cve_id, part, vendor, product
FROM all_mentions JOIN cve_records USING (record_id) ANTI JOIN cpe_dictionary USING (product)
