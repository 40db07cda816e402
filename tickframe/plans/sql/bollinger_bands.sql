WITH p AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM {daily_bars}
), w AS (
    SELECT symbol, trade_date,
           AVG(c_f) OVER win AS mid,
           CASE WHEN COUNT(c_f) OVER win >= 2 THEN STDDEV_SAMP(c_f) OVER win END AS sd
    FROM p
    WINDOW win AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, mid + 2 * sd AS bb_upper, mid AS bb_mid, mid - 2 * sd AS bb_lower FROM w
