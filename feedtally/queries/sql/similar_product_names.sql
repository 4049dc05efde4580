WITH lowered AS (
    SELECT product, bool_or(source = 'dict') AS listed,
           translate(product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM both_names GROUP BY product
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS size
    FROM (
        SELECT DISTINCT product, listed, substr(name, place, 3) AS gram
        FROM lowered, unnest(range(1, length(name) - 1)) AS r(place)
    )
)
SELECT m.product, d.product AS dict_product, count(*) / (m.size + d.size - count(*)) AS similarity
FROM grams m JOIN grams d USING (gram) WHERE NOT m.listed AND d.listed
GROUP BY m.product, d.product, m.size, d.size HAVING similarity >= 0.7
