-- Units, value and orders per tenant, order month and style, over all order lines.
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key),
dated AS (
    SELECT tenant, order_id,
           CAST(date_trunc('month', min(coalesce(order_date, CAST(created_at AS DATE)))) AS DATE) AS month
    FROM store_orders GROUP BY tenant, order_id
), l AS (
    SELECT l.tenant, o.month, l.order_id, l.quantity, l.unit_price,
           CASE WHEN l.barcode IS NULL OR l.barcode = '' THEN k.barcode ELSE l.barcode END AS barcode
    FROM order_lines l
    JOIN dated o ON o.tenant = l.tenant AND o.order_id = l.order_id
    LEFT JOIN per_key k ON k.sku_key = l.sku_key
), styles AS (
    SELECT b.barcode, arg_max(b.style_id, (b.seq, b.style_id)) AS style_id
    FROM sku_barcodes b WHERE b.barcode IS NOT NULL GROUP BY b.barcode
)
SELECT l.tenant, l.month, s.style_id, st.style_code,
       count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS value
FROM l
LEFT JOIN styles s ON s.barcode = l.barcode
LEFT JOIN erp_styles st ON st.style_id = s.style_id
GROUP BY ALL
