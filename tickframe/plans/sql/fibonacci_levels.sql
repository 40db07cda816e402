WITH w AS (
    SELECT symbol, trade_date,
           CASE WHEN COUNT(close) OVER win = 20 THEN MAX(close) OVER win END AS hi,
           CASE WHEN COUNT(close) OVER win = 20 THEN MIN(close) OVER win END AS lo
    FROM {daily_bars}
    WINDOW win AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, hi - 0.236 * (hi - lo) AS fib_236, hi - 0.382 * (hi - lo) AS fib_382,
       hi - 0.618 * (hi - lo) AS fib_618
FROM w
