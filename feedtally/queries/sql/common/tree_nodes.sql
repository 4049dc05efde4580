-- Every root and descendant of every revision.
WITH RECURSIVE roots AS (
    SELECT record_id, generate_subscripts(nodes, 1) - 1 AS root_pos, unnest(nodes) AS root
    FROM (SELECT DISTINCT record_id, nodes FROM cve_records)
), walk AS (
    SELECT record_id, root_pos, root_pos::VARCHAR AS node_path, 0 AS depth,
           try_cast(root AS JSON) AS node
    FROM roots WHERE json_valid(root)
    UNION ALL
    SELECT record_id, root_pos, node_path || '.' || (place - 1), depth + 1, coalesce(child, 'null')
    FROM walk, unnest(json_extract(node, '$.children[*]')) WITH ORDINALITY AS c(child, place)
)
SELECT *, coalesce(json_array_length(node, '$.children'), 0) = 0 AS is_leaf FROM walk
