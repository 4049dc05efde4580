SELECT DISTINCT 'cpe:2.3:' || concat_ws(':', part, vendor, product, version, update_, edition,
                                        language, sw_edition, target_hw, target_sw, other) AS uri
FROM cpe_mentions ANTI JOIN cpe_dictionary USING (product)
WHERE NOT regexp_matches(uri, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
