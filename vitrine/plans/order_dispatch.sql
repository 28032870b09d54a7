-- Payload or reject of every unsynced order (store customer '00000000000000', flat price 0.01).
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key),
filled AS (
    SELECT l.tenant, l.order_id, l.item_id, l.quantity, l.unit_price,
           CASE WHEN l.barcode IS NULL OR l.barcode = '' THEN k.barcode ELSE l.barcode END AS barcode
    FROM order_lines l LEFT JOIN per_key k ON k.sku_key = l.sku_key
), o AS (
    SELECT o.*, EXISTS (SELECT 1 FROM filled f WHERE f.tenant = o.tenant AND f.order_id = o.order_id) AS has_items,
           EXISTS (SELECT 1 FROM filled f WHERE f.tenant = o.tenant AND f.order_id = o.order_id
                   AND (f.barcode IS NULL OR f.barcode = '')) AS has_missing
    FROM store_orders o WHERE NOT synced
), t AS (
    SELECT *, CASE WHEN NOT has_items THEN 'no_items'
                   WHEN order_type NOT IN ('B2C', 'B2B') THEN 'unsupported_type'
                   WHEN has_missing THEN 'missing_barcode' ELSE 'accepted' END AS outcome
    FROM o
)
SELECT tenant, order_id, outcome, order_type,
       CASE WHEN outcome = 'accepted' THEN
            CASE WHEN order_type = 'B2C' THEN '00000000000000' ELSE tax_id END END AS customer,
       CASE WHEN outcome = 'accepted' THEN
            'Pedido N°: ' || order_number || ' | Cliente: ' || customer_name ||
            CASE WHEN order_type = 'B2B' THEN ' | Obs: ' || coalesce(remark, '') ELSE '' END || '.' END AS note,
       CASE WHEN outcome = 'accepted' THEN
            (SELECT list({'barcode': f.barcode, 'quantity': f.quantity,
                          'price': CAST(CASE WHEN t.order_type = 'B2C' THEN 0.01 ELSE f.unit_price END AS DECIMAL(13,2))}
                         ORDER BY f.item_id)
             FROM filled f WHERE f.tenant = t.tenant AND f.order_id = t.order_id) END AS items,
       CASE WHEN outcome = 'accepted' THEN
            CASE WHEN order_type = 'B2C' THEN [120] ELSE CAST([] AS INTEGER[]) END END AS installment_days
FROM t
