-- The three enrichment worklists, numbered by descending order id within tenant and list.
WITH l AS (
    SELECT tenant, order_id, 'sale' AS list FROM store_orders WHERE sale_number IS NULL
    UNION ALL
    SELECT tenant, order_id, 'invoice' FROM store_orders WHERE invoice_number IS NULL
    UNION ALL
    SELECT tenant, order_id, 'detail' FROM store_orders
    WHERE invoice_id IS NOT NULL AND (invoice_total IS NULL OR freight IS NULL)
)
SELECT tenant, order_id, list,
       CAST(row_number() OVER (PARTITION BY tenant, list ORDER BY order_id DESC) AS INTEGER) AS position
FROM l
