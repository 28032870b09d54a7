-- Newest contact record of each tax id as stored.
SELECT tax_id, contact_id, name, email, phone FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY contact_id DESC) AS rn
    FROM contact_history) WHERE rn = 1
