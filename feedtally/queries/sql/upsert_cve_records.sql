SELECT cve_id, record_id, feed_year, modified_at, description, impact.base_score AS base_score
FROM current_revisions WHERE NOT starts_with(coalesce(description, ''), '** REJECT **')
