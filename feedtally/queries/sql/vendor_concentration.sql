SELECT part, vendor, cnt, row_number() OVER ranking AS place,
       cnt / sum(cnt) OVER (PARTITION BY part) AS share,
       sum(cnt) OVER ranking / sum(cnt) OVER (PARTITION BY part) AS running_share
FROM (SELECT part, vendor, count(*) AS cnt FROM cve_triples GROUP BY ALL)
WINDOW ranking AS (PARTITION BY part ORDER BY cnt DESC, vendor)
