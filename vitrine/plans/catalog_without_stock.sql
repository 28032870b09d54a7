-- Catalogue rows of tenant A whose style has no sellable unit in warehouse 1.
WITH stock AS (
WITH latest AS (
    SELECT style_id, color_id, size_id, warehouse_id,
           arg_max_null(qty, (as_of, -seq)) AS qty
    FROM stock_balances
    WHERE warehouse_id = 1 AND qty IS NOT NULL
    GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS qty
    FROM stock_reservations
    WHERE warehouse_id = 1 AND qty IS NOT NULL
    GROUP BY ALL
), positions AS (
    SELECT coalesce(l.style_id, r.style_id) AS style_id,
           coalesce(l.color_id, r.color_id) AS color_id,
           coalesce(l.size_id, r.size_id) AS size_id,
           coalesce(l.warehouse_id, r.warehouse_id) AS warehouse_id,
           coalesce(l.qty, 0) AS on_hand, coalesce(r.qty, 0) AS reserved
    FROM latest l FULL JOIN reserved r
      ON l.style_id = r.style_id AND l.color_id = r.color_id
     AND l.size_id = r.size_id AND l.warehouse_id = r.warehouse_id
), skus AS (
    SELECT style_id, color_id, size_id, arg_max_null(barcode, seq) AS barcode
    FROM sku_barcodes GROUP BY ALL
), prices AS (
    SELECT barcode, arg_max_null(price, seq) AS price FROM barcode_prices GROUP BY ALL
), labelled AS (
    SELECT s.style_id, s.color_id, s.size_id, s.barcode,
           coalesce(st.style_code, 'N/A') AS style_code,
           coalesce(replace(st.style_code, '.', '-'), 'N/A') AS slug,
           coalesce(regexp_replace(regexp_replace(c.color_name, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                                   '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), 'N/A') AS cname,
           coalesce(CAST(c.color_code AS VARCHAR), '0') AS ccode,
           coalesce(z.size_name, 'N/A') AS size
    FROM skus s
    LEFT JOIN (SELECT * FROM erp_styles WHERE style_type = 26) st ON st.style_id = s.style_id
    LEFT JOIN erp_colors c ON c.color_id = s.color_id
    LEFT JOIN erp_sizes z ON z.size_id = s.size_id
)
SELECT slug || '-' || ccode || '-' || size AS sku_key,
       slug || '-' || replace(cname, ' ', '-') || '-' || size AS sku_color_key,
       style_code,
       cname || '-' || size AS variation,
       lb.barcode,
       CAST(CASE WHEN p.price IS NULL OR p.price = 0 THEN 0
                 ELSE floor(p.price * 2.0) + 0.90 END AS DECIMAL(13,2)) AS price_b2c,
       CAST(CASE WHEN p.price IS NULL OR p.price = 0 THEN 0
                 ELSE floor(p.price) + 0.90 END AS DECIMAL(13,2)) AS price_b2b,
       CAST(coalesce(pos.warehouse_id, 0) AS INTEGER) AS warehouse_id,
       CAST(round(coalesce(pos.on_hand, 0)) AS INTEGER) AS on_hand,
       CAST(round(coalesce(pos.reserved, 0)) AS INTEGER) AS reserved,
       CAST(round(coalesce(pos.on_hand, 0) - coalesce(pos.reserved, 0)) AS INTEGER) AS available
FROM labelled lb
LEFT JOIN positions pos
  ON pos.style_id = lb.style_id AND pos.color_id = lb.color_id AND pos.size_id = lb.size_id
LEFT JOIN prices p ON p.barcode = lb.barcode
), catalog AS (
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
), per_style AS (
    SELECT style_code, count(*) AS skus, sum(greatest(available, 0)) AS units
    FROM stock WHERE warehouse_id = 1 GROUP BY style_code
)
SELECT c.style_code, c.name, c.product_id, CAST(coalesce(p.skus, 0) AS BIGINT) AS skus
FROM catalog c LEFT JOIN per_style p ON p.style_code = c.style_code
WHERE coalesce(p.units, 0) = 0
