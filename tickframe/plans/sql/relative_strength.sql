WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM {daily_bars}
), m AS (
    SELECT symbol, trade_date,
           CASE WHEN COUNT(c_f) OVER w = 10 THEN AVG(c_f) OVER w END AS stock_mean
    FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT m.symbol, m.trade_date,
       COALESCE(CASE WHEN i.index_mean_10 <> 0 THEN m.stock_mean / i.index_mean_10 END, 1.0) AS rel_strength
FROM m ASOF LEFT JOIN {index_closes} i ON m.trade_date >= i.trade_date
