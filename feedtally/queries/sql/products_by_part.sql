SELECT part, count(*) AS cnt FROM cve_triples GROUP BY ALL
