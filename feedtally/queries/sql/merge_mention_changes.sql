WITH states AS (
    SELECT cve_id, record_id, false AS is_new FROM cve_records
    WHERE received_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY cve_id ORDER BY modified_at DESC NULLS LAST, record_id DESC
    ) = 1
    UNION ALL
    SELECT cve_id, record_id, true FROM current_revisions
), counted AS (
    SELECT cve_id, uri, count(*) FILTER (NOT is_new) AS old_count,
           count(*) FILTER (is_new) AS new_count
    FROM states JOIN all_mentions USING (record_id) GROUP BY ALL
)
SELECT cve_id, uri,
       CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END
           AS change_type,
       old_count, new_count
FROM counted WHERE old_count <> new_count
