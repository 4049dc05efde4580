-- The current revision of each vulnerability.
SELECT * FROM cve_records
QUALIFY row_number() OVER (
    PARTITION BY cve_id ORDER BY modified_at DESC NULLS LAST, record_id DESC
) = 1
