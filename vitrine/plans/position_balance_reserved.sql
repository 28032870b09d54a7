-- Latest balance and reservation total per position of warehouse 1, unrounded.
WITH latest AS (
    SELECT style_id, color_id, size_id, warehouse_id, arg_max_null(qty, (as_of, -seq)) AS qty
    FROM stock_balances WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS qty
    FROM stock_reservations WHERE warehouse_id = 1 AND qty IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.style_id, r.style_id) AS style_id, coalesce(l.color_id, r.color_id) AS color_id,
       coalesce(l.size_id, r.size_id) AS size_id,
       CAST(coalesce(l.warehouse_id, r.warehouse_id) AS INTEGER) AS warehouse_id,
       CAST(coalesce(l.qty, 0) AS DECIMAL(18,4)) AS on_hand,
       CAST(coalesce(r.qty, 0) AS DECIMAL(18,4)) AS reserved,
       CAST(coalesce(l.qty, 0) - coalesce(r.qty, 0) AS DECIMAL(18,4)) AS available
FROM latest l FULL JOIN reserved r
  ON l.style_id = r.style_id AND l.color_id = r.color_id
 AND l.size_id = r.size_id AND l.warehouse_id = r.warehouse_id
