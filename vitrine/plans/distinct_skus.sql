-- Every barcoded SKU with its number of distinct barcodes.
SELECT style_id, color_id, size_id, count(DISTINCT barcode) AS barcodes
FROM sku_barcodes GROUP BY ALL
