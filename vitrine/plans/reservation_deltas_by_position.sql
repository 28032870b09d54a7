-- Net reserved quantity and number of reservation changes per position.
SELECT style_id, color_id, size_id, CAST(warehouse_id AS INTEGER) AS warehouse_id,
       CAST(sum(qty) AS DECIMAL(18,4)) AS net_reserved, count(*) AS changes
FROM stock_reservations WHERE qty IS NOT NULL GROUP BY ALL
