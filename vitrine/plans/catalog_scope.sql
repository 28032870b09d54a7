-- Variants of scope A: a collection that is present and not retired.
SELECT * FROM product_variants
WHERE collection IS NOT NULL
  AND collection NOT IN ('VERÃO 2019', 'VERÃO 2020', 'VERÃO 2021', 'VERÃO 2022', 'VERÃO 2023',
                         'INVERNO 2019', 'INVERNO 2020', 'INVERNO 2021', 'INVERNO 2022')
