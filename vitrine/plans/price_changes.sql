-- Barcodes whose retail (price x 2.0) or wholesale channel price, each with the ninety-cent
-- ending and 0 for a missing or zero price, differs between the two latest price reads.
WITH reads AS (SELECT DISTINCT barcode, seq, price FROM barcode_prices),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY barcode ORDER BY seq DESC) AS r FROM reads
), two AS (
    SELECT l.barcode, p.price AS previous_price, l.price AS latest_price
    FROM ranked l JOIN ranked p ON p.barcode = l.barcode AND l.r = 1 AND p.r = 2
), channels AS (
    SELECT barcode, previous_price, latest_price,
           CAST(CASE WHEN previous_price IS NULL OR previous_price = 0 THEN 0
                     ELSE floor(previous_price * 2.0) + 0.90 END AS DECIMAL(13,2)) AS previous_b2c,
           CAST(CASE WHEN latest_price IS NULL OR latest_price = 0 THEN 0
                     ELSE floor(latest_price * 2.0) + 0.90 END AS DECIMAL(13,2)) AS latest_b2c,
           CAST(CASE WHEN previous_price IS NULL OR previous_price = 0 THEN 0
                     ELSE floor(previous_price) + 0.90 END AS DECIMAL(13,2)) AS previous_b2b,
           CAST(CASE WHEN latest_price IS NULL OR latest_price = 0 THEN 0
                     ELSE floor(latest_price) + 0.90 END AS DECIMAL(13,2)) AS latest_b2b
    FROM two
)
SELECT * FROM channels WHERE previous_b2c <> latest_b2c OR previous_b2b <> latest_b2b
