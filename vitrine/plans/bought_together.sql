-- Styles that orders hold together, with the lift of each pair.
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key
), styles AS (SELECT barcode, max_by(style_id, seq) AS style_id FROM sku_barcodes GROUP BY barcode
), held AS (
    SELECT DISTINCT l.tenant, l.order_id, s.style_id
    FROM order_lines l
    LEFT JOIN per_key k ON k.sku_key = l.sku_key
    JOIN styles s ON s.barcode = coalesce(nullif(l.barcode, ''), k.barcode)
), each_style AS (SELECT style_id, count(*) AS n FROM held GROUP BY style_id
), total AS (SELECT count(*) AS n FROM (SELECT DISTINCT tenant, order_id FROM held)
), pairs AS (
    SELECT a.style_id AS style_a, b.style_id AS style_b, count(*) AS orders
    FROM held a JOIN held b ON b.tenant = a.tenant AND b.order_id = a.order_id AND a.style_id < b.style_id
    GROUP BY a.style_id, b.style_id
)
SELECT style_a, style_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * total.n / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN each_style x ON x.style_id = style_a JOIN each_style y ON y.style_id = style_b, total
