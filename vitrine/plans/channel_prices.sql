-- Retail (x2.0) and wholesale price with the ninety-cent ending, per barcode.
WITH p AS (SELECT barcode, arg_max_null(price, seq) AS price FROM barcode_prices GROUP BY ALL)
SELECT barcode, price,
       CAST(CASE WHEN price IS NULL OR price = 0 THEN 0 ELSE floor(price * 2.0) + 0.90 END
            AS DECIMAL(13,2)) AS price_b2c,
       CAST(CASE WHEN price IS NULL OR price = 0 THEN 0 ELSE floor(price) + 0.90 END
            AS DECIMAL(13,2)) AS price_b2b
FROM p
