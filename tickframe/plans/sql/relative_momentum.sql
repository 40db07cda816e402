WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM {daily_bars}
), a AS (
    SELECT p.symbol, p.trade_date, p.c_f, i.index_close
    FROM p ASOF LEFT JOIN {index_closes} i ON p.trade_date >= i.trade_date
)
SELECT symbol, trade_date,
       (c_f / LAG(c_f, 20) OVER w - 1) - (index_close / LAG(index_close, 20) OVER w - 1) AS rel_mom_20,
       (c_f / LAG(c_f, 60) OVER w - 1) - (index_close / LAG(index_close, 60) OVER w - 1) AS rel_mom_60
FROM a WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
