-- Unsynced orders, numbered by ascending order id within each tenant.
SELECT tenant, order_id, order_number, order_type, created_at,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY order_id) AS INTEGER) AS position
FROM store_orders WHERE NOT synced
