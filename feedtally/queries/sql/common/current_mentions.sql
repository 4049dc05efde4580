-- The mentions of current revisions, with the facts of their vulnerability.
SELECT m.*, cve_id, feed_year, published_at, impact.base_score AS base_score
FROM all_mentions m JOIN current_revisions USING (record_id)
