SELECT * FROM cpe_mentions ANTI JOIN cpe_dictionary USING (product)
