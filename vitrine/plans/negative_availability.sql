-- Positions of every warehouse where reservations exceed the latest balance.
WITH latest AS (
    SELECT style_id, color_id, size_id, warehouse_id, arg_max_null(qty, (as_of, -seq)) AS qty
    FROM stock_balances WHERE qty IS NOT NULL GROUP BY ALL
), reserved AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS qty
    FROM stock_reservations WHERE qty IS NOT NULL GROUP BY ALL
), pos AS (
    SELECT coalesce(l.style_id, r.style_id) AS style_id, coalesce(l.color_id, r.color_id) AS color_id,
           coalesce(l.size_id, r.size_id) AS size_id,
           coalesce(l.warehouse_id, r.warehouse_id) AS warehouse_id,
           coalesce(l.qty, 0) AS on_hand, coalesce(r.qty, 0) AS reserved
    FROM latest l FULL JOIN reserved r
      ON l.style_id = r.style_id AND l.color_id = r.color_id
     AND l.size_id = r.size_id AND l.warehouse_id = r.warehouse_id
)
SELECT style_id, color_id, size_id, CAST(warehouse_id AS INTEGER) AS warehouse_id,
       CAST(on_hand AS DECIMAL(18,4)) AS on_hand, CAST(reserved AS DECIMAL(18,4)) AS reserved,
       CAST(reserved - on_hand AS DECIMAL(18,4)) AS shortfall
FROM pos WHERE on_hand - reserved < 0
