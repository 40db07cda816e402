WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER run AS c_f,
           last_value(high IGNORE NULLS) OVER run AS h_f,
           last_value(low IGNORE NULLS) OVER run AS l_f
    FROM {daily_bars}
    WINDOW run AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), t AS (
    SELECT symbol, trade_date,
           GREATEST(h_f - l_f,
                    abs(h_f - LAG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date)),
                    abs(l_f - LAG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date))) AS true_range
    FROM p
)
SELECT symbol, trade_date, true_range,
       AVG(true_range) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr
FROM t
