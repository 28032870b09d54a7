-- Opening and closing stock, units in and out, average stock and turnover per style, warehouse
-- and month, summed over every position on every month from its first balance month.
WITH d AS (
    SELECT style_id, color_id, size_id, warehouse_id, as_of, arg_min_null(qty, seq) AS qty
    FROM stock_balances WHERE qty IS NOT NULL GROUP BY ALL
), l AS (
    SELECT *, CAST(date_trunc('month', as_of) AS DATE) AS month,
           qty - lag(qty) OVER (PARTITION BY style_id, color_id, size_id, warehouse_id
                                ORDER BY as_of) AS change
    FROM d
), first_ AS (
    SELECT style_id, color_id, size_id, warehouse_id, min(month) AS first_month FROM l GROUP BY ALL
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM l
), grid AS (
    SELECT f.style_id, f.color_id, f.size_id, f.warehouse_id, m.month
    FROM first_ f JOIN months m ON m.month >= f.first_month
), pos AS (
    SELECT g.style_id, g.warehouse_id, g.month,
           coalesce(
               (SELECT arg_max(b.qty, b.as_of) FROM d b
                WHERE b.style_id = g.style_id AND b.color_id = g.color_id AND b.size_id = g.size_id
                  AND b.warehouse_id = g.warehouse_id AND b.as_of < g.month),
               (SELECT arg_min(b.qty, b.as_of) FROM d b
                WHERE b.style_id = g.style_id AND b.color_id = g.color_id AND b.size_id = g.size_id
                  AND b.warehouse_id = g.warehouse_id AND b.as_of <= last_day(g.month))) AS opening,
           (SELECT arg_max(b.qty, b.as_of) FROM d b
            WHERE b.style_id = g.style_id AND b.color_id = g.color_id AND b.size_id = g.size_id
              AND b.warehouse_id = g.warehouse_id AND b.as_of <= last_day(g.month)) AS closing,
           (SELECT coalesce(sum(greatest(x.change, 0)), 0) FROM l x
            WHERE x.style_id = g.style_id AND x.color_id = g.color_id AND x.size_id = g.size_id
              AND x.warehouse_id = g.warehouse_id AND x.month = g.month) AS units_in,
           (SELECT coalesce(sum(greatest(-x.change, 0)), 0) FROM l x
            WHERE x.style_id = g.style_id AND x.color_id = g.color_id AND x.size_id = g.size_id
              AND x.warehouse_id = g.warehouse_id AND x.month = g.month) AS units_out
    FROM grid g
), s AS (
    SELECT style_id, warehouse_id, month, sum(opening) AS opening, sum(closing) AS closing,
           sum(units_in) AS units_in, sum(units_out) AS units_out
    FROM pos GROUP BY ALL
)
SELECT s.style_id, st.style_code, CAST(s.warehouse_id AS INTEGER) AS warehouse_id, s.month,
       CAST(s.opening AS DECIMAL(18,4)) AS opening, CAST(s.closing AS DECIMAL(18,4)) AS closing,
       CAST(s.units_in AS DECIMAL(18,4)) AS units_in, CAST(s.units_out AS DECIMAL(18,4)) AS units_out,
       CAST((s.opening + s.closing) / 2 AS DECIMAL(19,5)) AS avg_balance,
       CASE WHEN (s.opening + s.closing) / 2 > 0
            THEN CAST(s.units_out AS DOUBLE) / CAST(CAST((s.opening + s.closing) / 2 AS DECIMAL(19,5)) AS DOUBLE)
       END AS turnover
FROM s LEFT JOIN erp_styles st ON st.style_id = s.style_id
