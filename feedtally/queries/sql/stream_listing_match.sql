SELECT m.name_id AS mention_id, l.name_id AS listing_id, uri,
       (epoch_us(l.seen_at) - epoch_us(m.seen_at)) // 1000000 AS wait_seconds
FROM logged_names m JOIN logged_names l USING (uri)
WHERE m.feed = 'cve' AND l.feed = 'dict'
    AND epoch_us(l.seen_at) - epoch_us(m.seen_at) BETWEEN 0 AND 30 * 86400000000
