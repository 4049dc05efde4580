SELECT * FROM cpe_dictionary SEMI JOIN cpe_mentions USING (product)
