SELECT record_id, node_path, depth,
       CASE json_type(node, '$.cpe_match') WHEN 'ARRAY'
           THEN json_array_length(node, '$.cpe_match')::INTEGER END AS match_count
FROM tree_nodes WHERE is_leaf
