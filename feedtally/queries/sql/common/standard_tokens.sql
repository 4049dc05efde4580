-- Each logged name once, with its tokens t as the naming standard cuts them.
SELECT DISTINCT name_id, feed, uri,
       regexp_extract_all(':' || uri, '(?s):((?:[^:\\]|\\.|\\$)*)', 1) AS t
FROM cpe_names
