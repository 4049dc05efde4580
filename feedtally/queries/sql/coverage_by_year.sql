WITH per_cve AS (
    SELECT r.feed_year, count(product) AS total,
           count(product) FILTER (product NOT IN (SELECT product FROM dict_triples)) AS unlisted
    FROM current_revisions r LEFT JOIN all_mentions USING (record_id) GROUP BY cve_id, r.feed_year
)
SELECT feed_year, count(*) AS cves, count(*) FILTER (total = 0) AS without_mentions,
       count(*) FILTER (total > 0 AND unlisted = 0) AS fully_listed,
       count(*) FILTER (unlisted BETWEEN 1 AND total - 1) AS partly_listed,
       count(*) FILTER (total > 0 AND unlisted = total) AS not_listed,
       sum(total)::BIGINT AS mentions, sum(unlisted)::BIGINT AS unlisted_mentions
FROM per_cve GROUP BY ALL
