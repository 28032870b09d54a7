-- Smallest barcode per SKU key text, keys built with any style type.
WITH lab AS (
    SELECT b.barcode, coalesce(replace(st.style_code, '.', '-'), 'N/A') AS slug,
           coalesce(CAST(c.color_code AS VARCHAR), '0') AS ccode,
           coalesce(z.size_name, 'N/A') AS size
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
)
SELECT slug || '-' || ccode || '-' || size AS sku_key, min(barcode) AS barcode
FROM lab GROUP BY 1
