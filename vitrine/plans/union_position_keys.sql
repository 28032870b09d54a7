-- Every position in either stock source and which sources hold it.
WITH b AS (SELECT DISTINCT style_id, color_id, size_id, warehouse_id FROM stock_balances),
     r AS (SELECT DISTINCT style_id, color_id, size_id, warehouse_id FROM stock_reservations)
SELECT coalesce(b.style_id, r.style_id) AS style_id, coalesce(b.color_id, r.color_id) AS color_id,
       coalesce(b.size_id, r.size_id) AS size_id,
       CAST(coalesce(b.warehouse_id, r.warehouse_id) AS INTEGER) AS warehouse_id,
       b.style_id IS NOT NULL AS in_balances, r.style_id IS NOT NULL AS in_reservations
FROM b FULL JOIN r
  ON b.style_id = r.style_id AND b.color_id = r.color_id
 AND b.size_id = r.size_id AND b.warehouse_id = r.warehouse_id
