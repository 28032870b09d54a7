-- The four marketing texts of every product from its newest non-NULL marketing note.
WITH n AS (
    SELECT product_id, arg_max_null(note, seq) AS note FROM product_notes
    WHERE note_type = 'DESCRICAO MARKETING' AND note IS NOT NULL GROUP BY product_id
), p AS (
    SELECT v.product_id, string_split(coalesce(n.note, ''), '|') AS parts
    FROM product_variants v LEFT JOIN n ON n.product_id = v.product_id
)
SELECT product_id,
       coalesce(nullif(regexp_replace(parts[1], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS seo_description,
       coalesce(nullif(regexp_replace(parts[2], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS short_description,
       coalesce(nullif(regexp_replace(parts[3], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS long_description,
       coalesce(nullif(regexp_replace(parts[4], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), ''), 'NÃO INFORMADO') AS keywords
FROM p
