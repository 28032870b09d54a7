-- Legacy stock: one row per position of warehouse 1 that has a balance.
WITH latest AS (
    SELECT style_id, color_id, size_id, warehouse_id,
           arg_max_null(qty, (as_of, -seq)) AS on_hand
    FROM stock_balances
    WHERE warehouse_id = 1 AND qty IS NOT NULL
    GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS qty
    FROM stock_reservations
    WHERE warehouse_id = 1 AND qty IS NOT NULL
    GROUP BY ALL
), skus AS (
    SELECT style_id, color_id, size_id, arg_max_null(barcode, seq) AS barcode
    FROM sku_barcodes GROUP BY ALL
), prices AS (
    SELECT barcode, arg_max_null(price, seq) AS price FROM barcode_prices GROUP BY ALL
), rows_ AS (
    SELECT l.*, coalesce(r.qty, 0) AS reserved, s.barcode, p.price,
           coalesce(st.style_code, 'N/A') AS style_code,
           coalesce(replace(st.style_code, '.', '-'), 'N/A') AS slug,
           coalesce(regexp_replace(regexp_replace(c.color_name, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                                   '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), 'N/A') AS cname,
           coalesce(CAST(c.color_code AS VARCHAR), '0') AS ccode,
           coalesce(z.size_name, 'N/A') AS size
    FROM latest l
    LEFT JOIN reserved r ON l.style_id = r.style_id AND l.color_id = r.color_id
         AND l.size_id = r.size_id AND l.warehouse_id = r.warehouse_id
    LEFT JOIN skus s ON s.style_id = l.style_id AND s.color_id = l.color_id AND s.size_id = l.size_id
    LEFT JOIN prices p ON p.barcode = s.barcode
    LEFT JOIN (SELECT * FROM erp_styles WHERE style_type = 26) st ON st.style_id = l.style_id
    LEFT JOIN erp_colors c ON c.color_id = l.color_id
    LEFT JOIN erp_sizes z ON z.size_id = l.size_id
)
SELECT slug || '-' || ccode || '-' || size AS sku_key,
       slug || '-' || replace(cname, ' ', '-') || '-' || size AS sku_color_key,
       style_code,
       cname || '-' || size AS variation,
       coalesce(barcode, '') AS barcode,
       CAST(CASE WHEN price IS NULL OR price = 0 THEN 0
                 ELSE floor(price * 2.0) + 0.90 END AS DECIMAL(13,2)) AS price_b2c,
       CAST(CASE WHEN price IS NULL OR price = 0 THEN 0
                 ELSE floor(price) + 0.90 END AS DECIMAL(13,2)) AS price_b2b,
       CAST(warehouse_id AS INTEGER) AS warehouse_id,
       CAST(round(on_hand) AS INTEGER) AS on_hand,
       CAST(round(reserved) AS INTEGER) AS reserved,
       CAST(round(on_hand - reserved) AS INTEGER) AS available
FROM rows_
