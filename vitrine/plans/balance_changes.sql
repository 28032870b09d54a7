-- Change between consecutive dated balances of each position.
WITH d AS (
    SELECT style_id, color_id, size_id, warehouse_id, as_of, arg_min_null(qty, seq) AS qty
    FROM stock_balances WHERE qty IS NOT NULL GROUP BY ALL
), l AS (
    SELECT *, lag(as_of) OVER w AS prev_as_of, lag(qty) OVER w AS prev_qty
    FROM d WINDOW w AS (PARTITION BY style_id, color_id, size_id, warehouse_id ORDER BY as_of)
)
SELECT style_id, color_id, size_id, CAST(warehouse_id AS INTEGER) AS warehouse_id, as_of, qty,
       prev_as_of, prev_qty, CAST(qty - prev_qty AS DECIMAL(18,4)) AS delta
FROM l WHERE prev_as_of IS NOT NULL
