-- Shipping weight with its default and the default package dimensions of every variant.
SELECT product_id, CAST(coalesce(nullif(weight, 0), 0.140) AS DECIMAL(10,3)) AS weight,
       CAST(0.200 AS DECIMAL(10,3)) AS width, CAST(0.200 AS DECIMAL(10,3)) AS height,
       CAST(0.200 AS DECIMAL(10,3)) AS depth
FROM product_variants
