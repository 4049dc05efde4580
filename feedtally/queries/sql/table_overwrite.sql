SELECT * FROM cpe_dictionary
