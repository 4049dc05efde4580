SELECT part, vendor, count(*) AS cnt FROM cve_triples GROUP BY ALL
