-- Orders lacking an email or phone whose stripped tax id has at least 11 characters.
SELECT tenant, order_id, regexp_replace(tax_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS tax_key,
       email IS NULL AS email_missing, phone IS NULL AS phone_missing
FROM store_orders
WHERE (email IS NULL OR phone IS NULL)
  AND length(regexp_replace(tax_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) >= 11
