-- Barcodes found by SKU key text for the unsynced orders' lines that lack one.
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key)
SELECT l.item_id, l.tenant, l.order_id, l.sku_key, k.barcode
FROM order_lines l
JOIN store_orders o ON o.tenant = l.tenant AND o.order_id = l.order_id AND NOT o.synced
LEFT JOIN per_key k ON k.sku_key = l.sku_key
WHERE l.barcode IS NULL OR l.barcode = ''
