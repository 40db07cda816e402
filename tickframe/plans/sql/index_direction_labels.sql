WITH p AS (
    SELECT index_code, trade_date,
           last_value(CASE WHEN isnan(close) THEN NULL ELSE close END IGNORE NULLS)
               OVER (PARTITION BY index_code ORDER BY trade_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM index_bars
), f AS (
    SELECT index_code, trade_date,
           LEAD(c_f, 5) OVER w / c_f - 1 AS fwd_ret_5,
           LEAD(trade_date, 5) OVER w AS ahead
    FROM p WINDOW w AS (PARTITION BY index_code ORDER BY trade_date)
)
SELECT index_code, trade_date, fwd_ret_5, CAST(COALESCE(fwd_ret_5 > 0, false) AS INTEGER) AS label
FROM f WHERE ahead IS NOT NULL
