SELECT cve_id, uri, count(*) FILTER (NOT is_leaf) AS occurrences, NOT bool_or(is_leaf) AS lost
FROM node_matches JOIN current_revisions USING (record_id) WHERE uri IS NOT NULL
GROUP BY cve_id, uri HAVING occurrences > 0
