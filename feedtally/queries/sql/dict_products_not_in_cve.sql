SELECT * FROM dict_triples ANTI JOIN cpe_mentions USING (product)
