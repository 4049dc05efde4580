-- Each logged usable name once, with its triple.
SELECT DISTINCT *, split_part(uri, ':', 3) AS part, split_part(uri, ':', 4) AS vendor,
       split_part(uri, ':', 5) AS product
FROM cpe_names WHERE len(string_split(uri, ':')) >= 13
