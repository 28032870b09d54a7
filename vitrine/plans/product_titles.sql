-- Storefront name and title of each distinct raw description (title suffix 'Loja').
WITH d AS (SELECT DISTINCT description FROM product_variants WHERE description IS NOT NULL),
n AS (
    SELECT description,
           replace(replace(replace(
               regexp_replace(regexp_replace(description, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                              '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
               'MC', 'MANGA CURTA'), 'ML', 'MANGA LONGA'), 'C/', 'COM') AS name
    FROM d
)
SELECT description, name, name || ' | Loja' AS title FROM n
