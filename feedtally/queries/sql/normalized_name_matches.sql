WITH forms AS (
    SELECT source, vendor, product, count(*) AS n,
           list_transform([vendor, product], lambda name: translate(
               name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ\_-. ', 'abcdefghijklmnopqrstuvwxyz'
           )) AS form
    FROM both_names GROUP BY source, vendor, product
)
SELECT m.vendor, m.product, d.vendor AS dict_vendor, d.product AS dict_product, m.n AS mentions
FROM (SELECT * FROM forms ANTI JOIN cpe_dictionary USING (vendor, product)) m
JOIN forms d ON d.source = 'dict' AND m.form = d.form
WHERE NOT list_contains(m.form, '')
