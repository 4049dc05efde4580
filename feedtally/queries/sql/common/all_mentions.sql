-- The mentions of every revision: the matches of leaves that carry a usable name.
SELECT *, split_part(uri, ':', 3) AS part, split_part(uri, ':', 4) AS vendor,
       split_part(uri, ':', 5) AS product
FROM node_matches WHERE is_leaf AND len(string_split(uri, ':')) >= 13
