WITH RECURSIVE telling AS (
    SELECT * FROM (SELECT DISTINCT vendor, product FROM both_names)
    QUALIFY count(*) OVER (PARTITION BY product) BETWEEN 2 AND 5
), linked AS (
    SELECT a.vendor, b.vendor AS other FROM telling a JOIN telling b USING (product)
    WHERE a.vendor <> b.vendor GROUP BY ALL HAVING count(*) >= 2
), reach AS (
    SELECT vendor, other FROM linked
    UNION
    SELECT reach.vendor, linked.other FROM reach JOIN linked ON linked.vendor = reach.other
)
SELECT vendor, links, min(other) AS group_vendor, count(*) AS group_size
FROM reach JOIN (SELECT vendor, count(*) AS links FROM linked GROUP BY ALL) USING (vendor)
GROUP BY ALL
