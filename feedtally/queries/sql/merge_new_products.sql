SELECT feed, part, vendor, product, count(*) AS row_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
           AS outcome
FROM (
    SELECT source AS feed, part, vendor, product, false AS is_new FROM both_names
    UNION ALL
    SELECT feed, part, vendor, product, true FROM logged_names WHERE feed IN ('dict', 'cve')
)
GROUP BY feed, part, vendor, product
