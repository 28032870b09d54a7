-- Stock totals per style code and warehouse of the current stock table.
WITH latest AS (
    SELECT style_id, color_id, size_id, warehouse_id, arg_max_null(qty, (as_of, -seq)) AS qty
    FROM stock_balances WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS qty
    FROM stock_reservations WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
), positions AS (
    SELECT coalesce(l.style_id, r.style_id) AS style_id, coalesce(l.color_id, r.color_id) AS color_id,
           coalesce(l.size_id, r.size_id) AS size_id,
           coalesce(l.warehouse_id, r.warehouse_id) AS warehouse_id,
           coalesce(l.qty, 0) AS on_hand, coalesce(r.qty, 0) AS reserved
    FROM latest l FULL JOIN reserved r
      ON l.style_id = r.style_id AND l.color_id = r.color_id
     AND l.size_id = r.size_id AND l.warehouse_id = r.warehouse_id
), skus AS (
    SELECT DISTINCT style_id, color_id, size_id FROM sku_barcodes
), stock AS (
    SELECT coalesce(st.style_code, 'N/A') AS style_code,
           CAST(coalesce(p.warehouse_id, 0) AS INTEGER) AS warehouse_id,
           CAST(round(coalesce(p.on_hand, 0)) AS INTEGER) AS on_hand,
           CAST(round(coalesce(p.reserved, 0)) AS INTEGER) AS reserved,
           CAST(round(coalesce(p.on_hand, 0) - coalesce(p.reserved, 0)) AS INTEGER) AS available
    FROM skus s
    LEFT JOIN positions p ON p.style_id = s.style_id AND p.color_id = s.color_id AND p.size_id = s.size_id
    LEFT JOIN (SELECT * FROM erp_styles WHERE style_type = 26) st ON st.style_id = s.style_id
)
SELECT style_code, warehouse_id, count(*) AS skus, CAST(sum(on_hand) AS BIGINT) AS on_hand,
       CAST(sum(reserved) AS BIGINT) AS reserved, CAST(sum(available) AS BIGINT) AS available,
       count(*) FILTER (WHERE available <= 0) AS stockouts
FROM stock GROUP BY ALL
