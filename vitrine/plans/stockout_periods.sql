-- Unbroken runs of balances without stock, and the next balance with stock.
WITH dated AS (
    SELECT style_id, color_id, size_id, warehouse_id, as_of, arg_min(qty, seq) AS qty
    FROM stock_balances WHERE qty IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, count(*) FILTER (WHERE qty > 0) OVER (
        PARTITION BY style_id, color_id, size_id, warehouse_id ORDER BY as_of) AS run FROM dated)
SELECT style_id, color_id, size_id, warehouse_id, min(as_of) FILTER (WHERE qty <= 0) AS from_date,
       lead(min(as_of)) OVER w AS until_date,
       CAST(lead(min(as_of)) OVER w - min(as_of) FILTER (WHERE qty <= 0) AS INTEGER) AS days
FROM runs GROUP BY style_id, color_id, size_id, warehouse_id, run
WINDOW w AS (PARTITION BY style_id, color_id, size_id, warehouse_id ORDER BY run)
QUALIFY from_date IS NOT NULL
