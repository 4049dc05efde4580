WITH counted AS (
    SELECT source, field, value, count(*) AS n, value NOT IN ('*', '-', '') AS concrete
    FROM both_names UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE source)))
    GROUP BY source, field, value
)
SELECT source, field, sum(n)::BIGINT AS row_count,
       sum(if(value = '*', n, 0))::BIGINT AS any_count,
       sum(if(value = '-', n, 0))::BIGINT AS na_count,
       sum(if(value = '', n, 0))::BIGINT AS empty_count,
       count(*) FILTER (concrete) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (concrete) AS top_value,
       max(if(concrete, n, 0)) AS top_count
FROM counted GROUP BY ALL
