-- One row per style code and raw description: smallest id and independent maxima.
SELECT style_code, description, min(product_id) AS product_id, max(composition) AS composition,
       max(care_code) AS care_code, max(tariff_code) AS tariff_code, max(brand) AS brand,
       max(weight) AS weight, max(collection) AS collection, count(*) AS variants
FROM product_variants WHERE description IS NOT NULL
GROUP BY style_code, description
