SELECT * FROM cpe_dictionary ANTI JOIN cpe_mentions USING (product)
