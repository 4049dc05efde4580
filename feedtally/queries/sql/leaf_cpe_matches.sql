SELECT cve_id, node_path, match_pos, uri, vulnerable,
       start_including, start_excluding, end_including, end_excluding
FROM node_matches JOIN current_revisions USING (record_id) WHERE is_leaf AND uri IS NOT NULL
