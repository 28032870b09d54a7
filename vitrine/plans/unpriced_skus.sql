-- SKUs whose chosen barcode (greatest seq) has no usable winning price.
WITH s AS (SELECT style_id, color_id, size_id, arg_max_null(barcode, seq) AS barcode
           FROM sku_barcodes GROUP BY ALL),
     p AS (SELECT barcode, arg_max_null(price, seq) AS price FROM barcode_prices GROUP BY ALL)
SELECT s.style_id, s.color_id, s.size_id, s.barcode,
       CASE WHEN p.barcode IS NULL THEN 'missing' WHEN p.price IS NULL THEN 'null' ELSE 'zero' END AS reason
FROM s LEFT JOIN p ON p.barcode = s.barcode
WHERE p.barcode IS NULL OR p.price IS NULL OR p.price = 0
