WITH steps AS (
    SELECT *, row_number() OVER history AS step, lead(modified_at) OVER history AS next_at
    FROM (SELECT DISTINCT cve_id, record_id, modified_at FROM cve_records WHERE modified_at IS NOT NULL)
    WINDOW history AS (PARTITION BY cve_id ORDER BY modified_at, record_id)
), named AS (
    SELECT *, step - row_number() OVER (PARTITION BY cve_id, part, vendor, product ORDER BY step) AS run
    FROM steps JOIN (SELECT DISTINCT record_id, part, vendor, product FROM all_mentions) USING (record_id)
)
SELECT cve_id, part, vendor, product, first(record_id ORDER BY step) AS first_record_id,
       min(modified_at) AS valid_from, last(next_at ORDER BY step) AS valid_to, count(*) AS revisions
FROM named GROUP BY cve_id, part, vendor, product, run
