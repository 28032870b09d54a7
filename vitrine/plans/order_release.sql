-- Release queue with the picking-list window around today's date and the newest picking outcome.
WITH picking AS (
    SELECT tenant, key, arg_max(coalesce(status, 0), reply_id) <> 200 AS picking_failed
    FROM erp_replies WHERE kind = 'picking' GROUP BY tenant, key)
SELECT o.tenant, o.order_id, o.erp_number,
       CAST(row_number() OVER (PARTITION BY o.tenant ORDER BY o.order_id) AS INTEGER) AS position,
       CAST(current_date - INTERVAL 5 DAY AS DATE) AS window_from,
       CAST(current_date + INTERVAL 5 DAY AS DATE) AS window_to, p.picking_failed
FROM store_orders o LEFT JOIN picking p ON p.tenant = o.tenant AND p.key = o.order_id
WHERE o.released = false AND coalesce(o.erp_number, 0) <> 0
