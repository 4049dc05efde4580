-- Every element of every node's cpe_match array. Fields of the wrong JSON type are null.
SELECT record_id, root_pos, node_path, is_leaf, (place - 1)::INTEGER AS match_pos,
       CASE json_type(m, '$.cpe23Uri') WHEN 'VARCHAR' THEN m ->> 'cpe23Uri' END AS uri,
       CASE json_type(m, '$.vulnerable') WHEN 'BOOLEAN'
           THEN (m ->> 'vulnerable') = 'true' END AS vulnerable,
       CASE json_type(m, '$.versionStartIncluding') WHEN 'VARCHAR'
           THEN m ->> 'versionStartIncluding' END AS start_including,
       CASE json_type(m, '$.versionStartExcluding') WHEN 'VARCHAR'
           THEN m ->> 'versionStartExcluding' END AS start_excluding,
       CASE json_type(m, '$.versionEndIncluding') WHEN 'VARCHAR'
           THEN m ->> 'versionEndIncluding' END AS end_including,
       CASE json_type(m, '$.versionEndExcluding') WHEN 'VARCHAR'
           THEN m ->> 'versionEndExcluding' END AS end_excluding
FROM tree_nodes, unnest(json_extract(node, '$.cpe_match[*]')) WITH ORDINALITY AS e(m, place)
