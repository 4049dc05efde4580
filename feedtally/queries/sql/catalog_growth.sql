WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', seen_at))::DATE AS named
    FROM logged_names WHERE seen_at IS NOT NULL
), firsts AS (
    SELECT feed, true AS is_vendor, min(named) AS named FROM dated GROUP BY feed, vendor
    UNION ALL
    SELECT feed, false, min(named) FROM dated GROUP BY feed, part, vendor, product
), calendar AS (
    SELECT feed, unnest(generate_series(min(named), max(named), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY feed
)
SELECT feed, month_start,
       count(*) FILTER (is_vendor AND named = month_start) AS new_vendors,
       count(*) FILTER (NOT is_vendor AND named = month_start) AS new_products,
       count(*) FILTER (is_vendor AND named <= month_start) AS total_vendors,
       count(*) FILTER (NOT is_vendor AND named <= month_start) AS total_products
FROM calendar JOIN firsts USING (feed) GROUP BY feed, month_start
