-- Distinct colour codes, colour names and sizes per style code and description.
SELECT style_code, description,
       coalesce(array_to_string(list_sort(list(DISTINCT color_code) FILTER (WHERE color_code IS NOT NULL)), ';'), '') AS color_codes,
       regexp_replace(regexp_replace(
           coalesce(array_to_string(list_sort(list(DISTINCT color_name) FILTER (WHERE color_name IS NOT NULL)), ';'), ''),
           '[\s\pZ\x0B\x85]*\([^)\n]*\)', '', 'g'), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS color_names,
       coalesce(array_to_string(list_sort(list(DISTINCT size_name) FILTER (WHERE size_name IS NOT NULL)), ';'), '') AS sizes
FROM product_variants WHERE description IS NOT NULL
GROUP BY style_code, description
