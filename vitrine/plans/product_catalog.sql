-- Storefront catalogue of tenant A (scope A, title suffix 'Loja').
WITH v AS (
    SELECT * FROM product_variants
    WHERE collection IS NOT NULL
      AND collection NOT IN ('VERÃO 2019', 'VERÃO 2020', 'VERÃO 2021', 'VERÃO 2022', 'VERÃO 2023',
                             'INVERNO 2019', 'INVERNO 2020', 'INVERNO 2021', 'INVERNO 2022')
      AND description IS NOT NULL
), g AS (
    SELECT style_code, description, min(product_id) AS product_id, max(composition) AS composition,
           max(care_code) AS care_code, max(tariff_code) AS tariff_code, max(brand) AS brand,
           max(weight) AS weight, max(collection) AS collection,
           coalesce(array_to_string(list_sort(list(DISTINCT color_code) FILTER (WHERE color_code IS NOT NULL)), ';'), '') AS color_codes,
           coalesce(array_to_string(list_sort(list(DISTINCT color_name) FILTER (WHERE color_name IS NOT NULL)), ';'), '') AS color_names_raw,
           coalesce(array_to_string(list_sort(list(DISTINCT size_name) FILTER (WHERE size_name IS NOT NULL)), ';'), '') AS sizes
    FROM v GROUP BY style_code, description
), n AS (
    SELECT product_id, arg_max_null(note, seq) AS note FROM product_notes
    WHERE note_type = 'DESCRICAO MARKETING' GROUP BY product_id
), j AS (
    SELECT g.*,
           replace(replace(replace(
               regexp_replace(regexp_replace(g.description, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                              '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
               'MC', 'MANGA CURTA'), 'ML', 'MANGA LONGA'), 'C/', 'COM') AS name,
           string_split(n.note, '|') AS parts
    FROM g LEFT JOIN n ON n.product_id = g.product_id
)
SELECT product_id, style_code, replace(style_code, '.', '-') AS sku, name, color_codes,
       regexp_replace(regexp_replace(color_names_raw, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                      '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS color_names,
       sizes, composition,
       CASE upper(regexp_replace(care_code, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'))
            WHEN 'MODELO 01' THEN 'MODO DE LAVAGEM: A LAVAGEM DEVE SER FEITA A MÃO, NÃO ALVEJAR E TENTAR METODO DE CLAREAMENTO, A PEÇA NÃO DEVE SER SECA NA MAQUINA, PASSAR NO FERRO FRIO, TEMPERATURA MAXIMA 110ºC, NÃO É PERMITIDO LAVAGEM A SECO, SECAR NA HORIZONTAL SEM TORCER.'
            WHEN 'MODELO 02' THEN 'MODO DE LAVAGEM: A LAVAGEM DEVE SER FEITA A MÃO, NÃO ALVEJAR E TENTAR METODO DE CLAREAMENTO, A PEÇA NÃO DEVE SER SECA NA MAQUINA, NÃO É PERMITIDO LAVAGEM A SECO, SECAR NA HORIZONTAL SEM TORCER, NÃO PASSAR .'
            ELSE 'AJUSTAR INFORMAÇÃO' END AS care_text,
       tariff_code, brand, CAST(coalesce(nullif(weight, 0), 0.140) AS DECIMAL(10,3)) AS weight,
       collection, name || ' | Loja' AS seo_title,
       coalesce(nullif(regexp_replace(parts[1], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS seo_description,
       coalesce(nullif(regexp_replace(parts[2], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS short_description,
       coalesce(nullif(regexp_replace(parts[3], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS long_description,
       coalesce(nullif(regexp_replace(parts[4], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS keywords,
       CAST(0.200 AS DECIMAL(10,3)) AS width, CAST(0.200 AS DECIMAL(10,3)) AS height,
       CAST(0.200 AS DECIMAL(10,3)) AS depth
FROM j
