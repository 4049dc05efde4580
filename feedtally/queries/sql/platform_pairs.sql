SELECT s.part, s.vendor, s.product, p.part AS platform_part, p.vendor AS platform_vendor,
       p.product AS platform_product, count(DISTINCT s.cve_id) AS cves
FROM current_mentions s
JOIN current_mentions p USING (record_id, root_pos)
JOIN tree_nodes root USING (record_id, root_pos)
WHERE root.depth = 0 AND (root.node ->> '$.operator') = 'AND' AND s.vulnerable AND NOT p.vulnerable
    AND (s.part, s.vendor, s.product) <> (p.part, p.vendor, p.product)
GROUP BY ALL
