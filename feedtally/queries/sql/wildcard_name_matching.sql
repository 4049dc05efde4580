SELECT m.*, count(d.part) AS dict_matches
FROM (SELECT *, count(*) AS mentions FROM cpe_mentions GROUP BY ALL) m
LEFT JOIN (SELECT DISTINCT * FROM cpe_dictionary) d
    ON m.part = d.part AND m.vendor = d.vendor AND m.product = d.product
    AND m.version IN ('*', d.version) AND m.update_ IN ('*', d.update_)
    AND m.edition IN ('*', d.edition) AND m.language IN ('*', d.language)
    AND m.sw_edition IN ('*', d.sw_edition) AND m.target_sw IN ('*', d.target_sw)
    AND m.target_hw IN ('*', d.target_hw) AND m.other IN ('*', d.other)
GROUP BY ALL
