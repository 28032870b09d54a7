-- The three text keys of every barcoded SKU (styles of type 26 only).
WITH skus AS (SELECT DISTINCT style_id, color_id, size_id FROM sku_barcodes),
lab AS (
    SELECT s.*, coalesce(replace(st.style_code, '.', '-'), 'N/A') AS slug,
           coalesce(regexp_replace(regexp_replace(c.color_name, '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'),
                                   '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), 'N/A') AS cname,
           coalesce(CAST(c.color_code AS VARCHAR), '0') AS ccode,
           coalesce(z.size_name, 'N/A') AS size
    FROM skus s
    LEFT JOIN (SELECT * FROM erp_styles WHERE style_type = 26) st ON st.style_id = s.style_id
    LEFT JOIN erp_colors c ON c.color_id = s.color_id
    LEFT JOIN erp_sizes z ON z.size_id = s.size_id
)
SELECT style_id, color_id, size_id,
       slug || '-' || ccode || '-' || size AS sku_key,
       slug || '-' || replace(cname, ' ', '-') || '-' || size AS sku_color_key,
       cname || '-' || size AS variation
FROM lab
