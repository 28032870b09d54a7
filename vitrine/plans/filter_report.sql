-- Report rows of tenant 'a' for an empty quick filter: every row.
SELECT order_id, customer_name FROM store_orders WHERE tenant = 'a'
