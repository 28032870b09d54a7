-- Stock positions whose SKU has no barcode row, with the rows found there.
WITH rows_ AS (
    SELECT style_id, color_id, size_id, warehouse_id FROM stock_balances
    UNION ALL
    SELECT style_id, color_id, size_id, warehouse_id FROM stock_reservations
)
SELECT style_id, color_id, size_id, CAST(warehouse_id AS INTEGER) AS warehouse_id, count(*) AS rows
FROM rows_ r
WHERE NOT EXISTS (SELECT 1 FROM sku_barcodes b WHERE b.style_id = r.style_id
                  AND b.color_id = r.color_id AND b.size_id = r.size_id)
GROUP BY ALL
