-- The 10 SKUs with the most net reservation in each warehouse.
WITH t AS (
    SELECT style_id, color_id, size_id, warehouse_id, sum(qty) AS net_reserved
    FROM stock_reservations WHERE qty IS NOT NULL GROUP BY ALL
)
SELECT style_id, color_id, size_id, CAST(warehouse_id AS INTEGER) AS warehouse_id,
       CAST(net_reserved AS DECIMAL(18,4)) AS net_reserved, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id
                                   ORDER BY net_reserved DESC, style_id, color_id, size_id) AS rank
      FROM t)
WHERE rank <= 10
