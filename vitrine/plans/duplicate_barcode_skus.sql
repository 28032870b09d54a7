-- SKUs with two or more barcodes, and barcodes used by two or more SKUs.
WITH pairs AS (SELECT DISTINCT style_id, color_id, size_id, barcode FROM sku_barcodes)
SELECT 'sku' AS kind, style_id, color_id, size_id, list_sort(list(barcode)) AS barcodes,
       count(*) AS n
FROM pairs GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'barcode', NULL, NULL, NULL, [barcode], count(*)
FROM pairs GROUP BY barcode HAVING count(*) > 1
