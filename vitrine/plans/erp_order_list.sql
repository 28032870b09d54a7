-- Orders of the newest good fetch of each list page, at their first place.
WITH pages AS (
    SELECT tenant, key AS page, arg_max(body, reply_id) AS body FROM erp_replies
    WHERE kind = 'list' AND status = 200 AND json_valid(body) GROUP BY tenant, key),
places AS (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.data') AS BIGINT) + 1)) AS place FROM pages),
orders AS (
    SELECT tenant, TRY_CAST(body ->> ('$.data[' || (place - 1) || '].number') AS BIGINT) AS number,
           body ->> ('$.data[' || (place - 1) || '].note') AS note, page, CAST(place AS INTEGER) AS place
    FROM places)
SELECT * FROM orders WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, number ORDER BY page, place) = 1
