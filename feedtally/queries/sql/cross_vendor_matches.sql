WITH owners AS (
    SELECT product, count(*) AS dict_vendors, first(vendor ORDER BY n DESC, vendor) AS likely_vendor
    FROM (SELECT product, vendor, count(*) AS n FROM cpe_dictionary GROUP BY ALL)
    GROUP BY ALL
)
SELECT part, vendor, product, count(*) AS mentions, dict_vendors, likely_vendor
FROM cpe_mentions ANTI JOIN cpe_dictionary USING (vendor, product) JOIN owners USING (product)
GROUP BY ALL
