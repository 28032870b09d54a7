-- Order count and value per stripped tax id and tenant.
SELECT tenant, regexp_replace(tax_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS tax_key,
       count(*) AS orders, count(*) FILTER (WHERE synced) AS synced_orders,
       CAST(sum(goods_total) AS DECIMAL(19,2)) AS goods_total,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM store_orders GROUP BY ALL
