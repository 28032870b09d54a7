-- Orders of tenant 'a' (an empty search term keeps them all).
SELECT order_id, customer_name FROM store_orders WHERE tenant = 'a'
