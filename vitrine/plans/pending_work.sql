-- Per tenant: unsynced orders and orders waiting for release.
SELECT tenant, count(*) FILTER (WHERE NOT synced) > 0 AS any_unsynced,
       count(*) FILTER (WHERE released = false AND coalesce(erp_number, 0) <> 0) > 0 AS any_unreleased,
       count(*) FILTER (WHERE NOT synced) AS unsynced,
       count(*) FILTER (WHERE released = false AND coalesce(erp_number, 0) <> 0) AS unreleased
FROM store_orders GROUP BY tenant
