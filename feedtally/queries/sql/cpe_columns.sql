SELECT name_id, t[3] AS part, t[4] AS vendor, t[5] AS product, t[6] AS version, t[7] AS update_,
       t[8] AS edition, t[9] AS language, t[10] AS sw_edition, t[12] AS target_sw,
       t[11] AS target_hw, t[13] AS other
FROM (SELECT name_id, string_split(uri, ':') AS t FROM logged_names)
