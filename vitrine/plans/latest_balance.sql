-- Newest balance per position: greatest as_of, then smallest seq; NULL quantities ignored.
SELECT style_id, color_id, size_id, warehouse_id, qty, as_of, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY style_id, color_id, size_id, warehouse_id
                                 ORDER BY as_of DESC, seq ASC) AS rn
    FROM stock_balances WHERE qty IS NOT NULL
) WHERE rn = 1
