SELECT * FROM dict_triples
