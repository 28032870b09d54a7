-- Missing emails and phones filled from the newest contact of the order's stripped tax id.
WITH c AS (
    SELECT tax_id, email, phone FROM (
        SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY contact_id DESC) AS rn
        FROM contact_history) WHERE rn = 1
), o AS (
    SELECT tenant, order_id, email, phone,
           regexp_replace(tax_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS tax_key
    FROM store_orders WHERE email IS NULL OR phone IS NULL
), f AS (
    SELECT o.tenant, o.order_id, o.email, o.phone,
           o.email IS NULL AND coalesce(c.email, '') <> '' AS fill_email,
           o.phone IS NULL AND coalesce(c.phone, '') <> '' AS fill_phone,
           c.email AS c_email, c.phone AS c_phone
    FROM o LEFT JOIN c ON c.tax_id = o.tax_key
    WHERE length(o.tax_key) >= 11
)
SELECT tenant, order_id, CASE WHEN fill_email THEN c_email ELSE email END AS email,
       CASE WHEN fill_phone THEN c_phone ELSE phone END AS phone,
       CAST(CAST(fill_email AS INTEGER) + CAST(fill_phone AS INTEGER) AS INTEGER) AS filled
FROM f
