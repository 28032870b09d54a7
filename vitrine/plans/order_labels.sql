-- Display labels and formatted fields of every order.
SELECT tenant, order_id,
       CASE WHEN phone IS NULL THEN ''
            WHEN length(regexp_replace(phone, '\D', '', 'g')) = 11 THEN
                regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^(\d{2})(\d{5})(\d{4})$', '(\1) \2-\3')
            WHEN length(regexp_replace(phone, '\D', '', 'g')) = 10 THEN
                regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^(\d{2})(\d{4})(\d{4})$', '(\1) \2-\3')
            ELSE phone END AS phone_display,
       coalesce(strftime(created_at - INTERVAL 3 HOUR, '%d/%m/%Y'), '') AS local_date,
       CASE WHEN synced THEN 'Sincronizado' ELSE 'Não Sincronizado' END AS sync_label,
       CASE WHEN coalesce(released, false) THEN 'Em Romaneio' ELSE 'Restrição' END AS release_label,
       CASE WHEN coalesce(erp_number, 0) = 0 THEN 'Falta Sincronizar' ELSE CAST(erp_number AS VARCHAR) END AS erp_label
FROM store_orders
