WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER run AS c_f,
           last_value(volume IGNORE NULLS) OVER run AS v_f
    FROM {daily_bars}
    WINDOW run AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), steps AS (
    SELECT symbol, trade_date,
           COALESCE(sign(c_f - LAG(c_f) OVER (PARTITION BY symbol ORDER BY trade_date)) * v_f, 0) AS step
    FROM p
)
SELECT symbol, trade_date,
       SUM(step) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM steps
