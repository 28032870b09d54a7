-- Unsynced B2B order lines whose unit price is not the barcode's wholesale price.
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key),
p AS (
    SELECT barcode, CAST(CASE WHEN price IS NULL OR price = 0 THEN 0 ELSE floor(price) + 0.90 END
                         AS DECIMAL(13,2)) AS price_b2b
    FROM (SELECT barcode, arg_max_null(price, seq) AS price FROM barcode_prices GROUP BY barcode)
), l AS (
    SELECT l.tenant, l.order_id, l.item_id, l.unit_price,
           CASE WHEN l.barcode IS NULL OR l.barcode = '' THEN k.barcode ELSE l.barcode END AS barcode
    FROM order_lines l
    JOIN store_orders o ON o.tenant = l.tenant AND o.order_id = l.order_id
     AND NOT o.synced AND o.order_type = 'B2B'
    LEFT JOIN per_key k ON k.sku_key = l.sku_key
)
SELECT l.tenant, l.order_id, l.item_id, l.barcode, l.unit_price, p.price_b2b
FROM l LEFT JOIN p ON p.barcode = l.barcode
WHERE l.barcode IS NOT NULL AND (p.price_b2b IS NULL OR l.unit_price <> p.price_b2b)
