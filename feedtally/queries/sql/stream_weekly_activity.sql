WITH dated AS (
    SELECT *, timezone('UTC', date_trunc('week', timezone('UTC', seen_at))::TIMESTAMP) AS week_start,
           epoch_us(received_at) - epoch_us(seen_at) > 30 * 86400000000 AS is_late
    FROM logged_names WHERE seen_at IS NOT NULL
)
SELECT feed, week_start, count(*) FILTER (NOT is_late) AS name_count,
       count(DISTINCT (part, vendor, product)) FILTER (NOT is_late) AS products,
       count(*) FILTER (is_late) AS late_count
FROM dated GROUP BY ALL
