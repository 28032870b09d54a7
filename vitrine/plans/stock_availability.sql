-- Current stock per barcoded SKU and warehouse 1, with channel prices (multiplier 2.0).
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
