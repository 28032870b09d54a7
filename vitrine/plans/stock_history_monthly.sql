-- Month-end balance of every position from its first balance month to the last month.
WITH r AS (
    SELECT *, CAST(date_trunc('month', as_of) AS DATE) AS month
    FROM stock_balances WHERE qty IS NOT NULL
), first_ AS (
    SELECT style_id, color_id, size_id, warehouse_id, min(month) AS first_month FROM r GROUP BY ALL
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM r
), grid AS (
    SELECT f.style_id, f.color_id, f.size_id, f.warehouse_id, m.month
    FROM first_ f JOIN months m ON m.month >= f.first_month
)
SELECT g.style_id, g.color_id, g.size_id, CAST(g.warehouse_id AS INTEGER) AS warehouse_id, g.month,
       (SELECT arg_max_null(b.qty, (b.as_of, -b.seq)) FROM r b
        WHERE b.style_id = g.style_id AND b.color_id = g.color_id AND b.size_id = g.size_id
          AND b.warehouse_id = g.warehouse_id
          AND b.as_of <= last_day(g.month)) AS qty
FROM grid g
