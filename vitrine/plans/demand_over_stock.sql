-- Barcodes whose quantity in unsynced orders exceeds their available stock in warehouse 1.
WITH keyed AS (
    SELECT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key,
           b.barcode
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), per_key AS (SELECT sku_key, min(barcode) AS barcode FROM keyed GROUP BY sku_key),
l AS (
    SELECT l.tenant, l.order_id, l.quantity,
           CASE WHEN l.barcode IS NULL OR l.barcode = '' THEN k.barcode ELSE l.barcode END AS barcode
    FROM order_lines l
    JOIN (SELECT DISTINCT tenant, order_id FROM store_orders WHERE NOT synced) o
      ON o.tenant = l.tenant AND o.order_id = l.order_id
    LEFT JOIN per_key k ON k.sku_key = l.sku_key
), demand AS (
    SELECT barcode, count(DISTINCT (tenant, order_id)) AS orders,
           CAST(sum(quantity) AS BIGINT) AS demand
    FROM l WHERE barcode IS NOT NULL GROUP BY barcode
), latest AS (
    SELECT style_id, color_id, size_id, arg_max_null(qty, (as_of, -seq)) AS qty
    FROM stock_balances WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, sum(qty) AS qty
    FROM stock_reservations WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
), positions AS (
    SELECT coalesce(a.style_id, r.style_id) AS style_id, coalesce(a.color_id, r.color_id) AS color_id,
           coalesce(a.size_id, r.size_id) AS size_id,
           coalesce(a.qty, 0) - coalesce(r.qty, 0) AS available
    FROM latest a FULL JOIN reserved r
      ON a.style_id = r.style_id AND a.color_id = r.color_id AND a.size_id = r.size_id
), skus AS (
    SELECT style_id, color_id, size_id, arg_max_null(barcode, seq) AS barcode
    FROM sku_barcodes GROUP BY ALL
), stock AS (
    SELECT s.barcode, CAST(sum(round(p.available)) AS BIGINT) AS available
    FROM skus s JOIN positions p
      ON p.style_id = s.style_id AND p.color_id = s.color_id AND p.size_id = s.size_id
    GROUP BY s.barcode
)
SELECT d.barcode, d.orders, d.demand, coalesce(s.available, 0) AS available,
       d.demand - greatest(coalesce(s.available, 0), 0) AS shortfall
FROM demand d LEFT JOIN stock s ON s.barcode = d.barcode
WHERE d.demand - greatest(coalesce(s.available, 0), 0) > 0
