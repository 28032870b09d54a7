-- Orders missing in the store or in the ERP's newest order list, and orders the ERP holds twice.
WITH pages AS (
    SELECT tenant, key AS page, max_by(body, reply_id) AS body
    FROM erp_replies WHERE kind = 'list' AND status = 200 AND json_valid(body)
    GROUP BY tenant, key
), entries AS (
    SELECT tenant, page, unnest(json_extract(body, '$.data[*]')) AS o FROM pages
), listed AS (
    SELECT tenant, try_cast(o->>'$.number' AS BIGINT) AS number, min(page) AS page FROM entries GROUP BY ALL
), erp AS (
    SELECT l.tenant, l.number, any_value(e.o->>'$.note') AS note
    FROM listed l JOIN entries e ON e.tenant = l.tenant AND e.page = l.page AND try_cast(e.o->>'$.number' AS BIGINT) = l.number
    GROUP BY l.tenant, l.number
), store AS (SELECT DISTINCT tenant, order_id, order_number, erp_number FROM store_orders)
SELECT tenant, 'not_in_erp' AS issue, order_id, erp_number, CAST(1 AS BIGINT) AS n
FROM store s WHERE coalesce(erp_number, 0) <> 0
AND NOT EXISTS (SELECT 1 FROM erp WHERE erp.tenant = s.tenant AND erp.number = s.erp_number)
UNION ALL
SELECT tenant, 'not_in_store', NULL, number, 1
FROM erp WHERE NOT EXISTS (SELECT 1 FROM store s WHERE s.tenant = erp.tenant AND s.erp_number = erp.number)
UNION ALL
SELECT s.tenant, 'held_twice', s.order_id, NULL, count(DISTINCT e.number)
FROM store s JOIN erp e ON e.tenant = s.tenant AND contains(e.note, 'PED-' || s.order_number)
 AND regexp_matches(e.note, 'PED-' || regexp_escape(s.order_number) || '([^\pL\pN]|$)')
GROUP BY s.tenant, s.order_id HAVING count(DISTINCT e.number) > 1
