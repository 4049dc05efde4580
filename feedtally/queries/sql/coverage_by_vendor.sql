WITH marked AS (
    SELECT *, product NOT IN (SELECT product FROM dict_triples) AS unlisted,
           product NOT IN (SELECT product FROM cve_triples) AS unmentioned
    FROM both_names
)
SELECT part, vendor,
       count(DISTINCT product) FILTER (source = 'dict') AS dict_products,
       count(DISTINCT product) FILTER (source = 'cve') AS cve_products,
       count(DISTINCT product) FILTER (unlisted) AS unlisted_products,
       count(DISTINCT product) FILTER (unmentioned) AS unmentioned_products,
       count(*) FILTER (source = 'cve') AS mentions,
       count(*) FILTER (unlisted) AS unlisted_mentions,
       (cve_products - unlisted_products) / nullif(cve_products, 0) AS listed_share
FROM marked GROUP BY part, vendor
