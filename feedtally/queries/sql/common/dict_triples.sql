-- The distinct products of the dictionary.
SELECT DISTINCT part, vendor, product FROM cpe_dictionary
