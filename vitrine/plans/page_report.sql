-- First page (25 rows) of tenant 'a' sorted by creation time, newest first.
SELECT order_id, CAST(position AS INTEGER) AS position FROM (
    SELECT order_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id) AS position
    FROM store_orders WHERE tenant = 'a')
WHERE position <= 25
