-- Orders per tenant and first unfinished processing step.
SELECT tenant, state, count(*) AS orders, min(created_at) AS oldest FROM (
    SELECT tenant, created_at,
           CASE WHEN NOT synced THEN 'unsynced'
                WHEN coalesce(erp_number, 0) = 0 THEN 'no_number'
                WHEN NOT coalesce(released, false) THEN 'to_release'
                WHEN sale_number IS NULL THEN 'no_sale'
                WHEN invoice_number IS NULL THEN 'no_invoice'
                ELSE 'done' END AS state
    FROM store_orders) GROUP BY ALL
