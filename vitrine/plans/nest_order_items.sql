-- Each order's lines as one list in item id order.
SELECT tenant, order_id,
       list({'barcode': barcode, 'quantity': quantity, 'unit_price': unit_price} ORDER BY item_id) AS items,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines GROUP BY tenant, order_id
