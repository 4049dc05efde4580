SELECT * FROM cpe_mentions SEMI JOIN cpe_dictionary USING (product)
