WITH keyed AS (
    SELECT source, unnest(['product', 'vendor_product', 'triple', 'version', 'name']) AS match_key,
           unnest([
               [product], [vendor, product], [part, vendor, product],
               [part, vendor, product, version],
               [part, vendor, product, version, update_, edition, language, sw_edition,
                target_sw, target_hw, other]
           ]) AS fields
    FROM both_names
), marked AS (
    SELECT *, count(DISTINCT source) OVER (PARTITION BY match_key, fields) = 2 AS shared FROM keyed
)
SELECT source, match_key, count(*) AS total_rows, count(*) FILTER (shared) AS matched_rows,
       count(DISTINCT fields) AS total_keys, count(DISTINCT fields) FILTER (shared) AS matched_keys
FROM marked GROUP BY ALL
