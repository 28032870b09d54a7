-- Unsynced orders without any line.
SELECT tenant, order_id, order_number FROM store_orders o
WHERE NOT synced
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.tenant = o.tenant AND l.order_id = o.order_id)
