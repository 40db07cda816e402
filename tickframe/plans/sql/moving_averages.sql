WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM {daily_bars}
)
SELECT symbol, trade_date,
       AVG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
       AVG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
       AVG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
       AVG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
FROM p
