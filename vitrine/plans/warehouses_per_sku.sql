-- Distinct warehouses, ascending, in which each SKU has any stock row.
SELECT style_id, color_id, size_id, list_sort(list(DISTINCT warehouse_id)) AS warehouses
FROM (SELECT style_id, color_id, size_id, warehouse_id FROM stock_balances
      UNION ALL
      SELECT style_id, color_id, size_id, warehouse_id FROM stock_reservations)
GROUP BY ALL
