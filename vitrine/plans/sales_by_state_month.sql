-- Invoiced orders and amounts per tenant, state and month of the order date.
SELECT tenant, state, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(goods_total) AS DECIMAL(19,2)) AS goods_total,
       CAST(sum(invoice_total) AS DECIMAL(19,2)) AS invoice_total,
       CAST(sum(freight) AS DECIMAL(19,2)) AS freight
FROM store_orders WHERE invoice_number IS NOT NULL GROUP BY ALL
