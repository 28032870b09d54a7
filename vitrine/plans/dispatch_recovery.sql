-- What to do with each unsynced order, given its earlier sends and the ERP's newest order list.
WITH pages AS (
    SELECT tenant, key AS page, max_by(body, reply_id) AS body
    FROM erp_replies WHERE kind = 'list' AND status = 200 AND json_valid(body)
    GROUP BY tenant, key
), places AS (
    SELECT tenant, page, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS place FROM pages
), erp AS (
    SELECT tenant, page, place, try_cast(json_extract_string(body, '$.data[' || place || '].number') AS BIGINT) AS number,
           json_extract_string(body, '$.data[' || place || '].note') AS note
    FROM places
), waiting AS (
    SELECT DISTINCT tenant, order_id, order_number, order_type FROM store_orders WHERE NOT synced
), sent AS (
    SELECT tenant, key AS order_id, count(*) AS sends, bool_or(coalesce(status, 0) = 200) AS accepted,
           max_by(number, reply_id) FILTER (number IS NOT NULL) AS number
    FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN try_cast(json_extract_string(body, '$.data[0].number') AS BIGINT) END AS number
          FROM erp_replies WHERE kind = 'send')
    GROUP BY tenant, key
), found AS (
    SELECT w.tenant, w.order_id, min_by(e.number, (e.page, e.place)) AS number
    FROM waiting w JOIN erp e ON e.tenant = w.tenant AND e.number IS NOT NULL AND contains(e.note, 'PED-' || w.order_number)
     AND regexp_matches(e.note, 'PED-' || regexp_escape(w.order_number) || '([^\pL\pN]|$)')
    GROUP BY w.tenant, w.order_id
), keyed AS (
    SELECT DISTINCT coalesce(replace(st.style_code, '.', '-'), 'N/A') || '-' ||
           coalesce(CAST(c.color_code AS VARCHAR), '0') || '-' || coalesce(z.size_name, 'N/A') AS sku_key
    FROM sku_barcodes b
    LEFT JOIN erp_styles st ON st.style_id = b.style_id
    LEFT JOIN erp_colors c ON c.color_id = b.color_id
    LEFT JOIN erp_sizes z ON z.size_id = b.size_id
), held AS (
    SELECT l.tenant, l.order_id, bool_or(coalesce(l.barcode, '') = '' AND k.sku_key IS NULL) AS lacking
    FROM order_lines l LEFT JOIN keyed k ON k.sku_key = l.sku_key
    GROUP BY l.tenant, l.order_id
)
SELECT w.tenant, w.order_id,
       CASE WHEN s.accepted THEN 'acknowledged' WHEN s.sends > 0 AND f.number IS NOT NULL THEN 'recovered'
            WHEN h.order_id IS NULL OR w.order_type NOT IN ('B2C', 'B2B') OR h.lacking THEN 'reject'
            WHEN s.sends > 0 THEN 'resend' ELSE 'send' END AS action,
       CASE WHEN s.accepted THEN s.number WHEN s.sends > 0 THEN f.number END AS erp_number,
       coalesce(s.sends, 0) AS sends
FROM waiting w
LEFT JOIN sent s ON s.tenant = w.tenant AND s.order_id = w.order_id
LEFT JOIN found f ON f.tenant = w.tenant AND f.order_id = w.order_id
LEFT JOIN held h ON h.tenant = w.tenant AND h.order_id = w.order_id
