-- Repeated order keys and lines without an order.
SELECT 'duplicate_order' AS kind, tenant, order_id, CAST(NULL AS BIGINT) AS item_id, count(*) AS n
FROM store_orders GROUP BY tenant, order_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_line', l.tenant, l.order_id, l.item_id, CAST(1 AS BIGINT)
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.tenant = l.tenant AND o.order_id = l.order_id)
