WITH w AS (
    SELECT symbol, trade_date, close,
           CASE WHEN COUNT(close) OVER ahead = 14 THEN MAX(close) OVER ahead END AS fmax,
           CASE WHEN COUNT(close) OVER ahead = 14 THEN MIN(close) OVER ahead END AS fmin,
           LEAD(close, 14) OVER (PARTITION BY symbol ORDER BY trade_date) AS fend
    FROM {daily_bars}
    WINDOW ahead AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
), o AS (
    SELECT symbol, trade_date, fend / close - 1 AS fwd_ret, fmax / close - 1 AS fwd_max_ret,
           fmin / close - 1 AS drawdown, (fmax - fmin) / close AS range_ratio
    FROM w
    WHERE fend IS NOT NULL AND fmax IS NOT NULL AND fmin IS NOT NULL AND close IS NOT NULL AND close <> 0
)
SELECT o.symbol, o.trade_date, fwd_ret, fwd_max_ret, drawdown, range_ratio,
       abs(fwd_ret) / (abs(drawdown) + 0.001) AS reward_risk, r.benchmark_ret,
       CAST(CASE WHEN fwd_ret > 0.10 AND drawdown > -0.10 THEN 1 WHEN fwd_ret <= -0.05 THEN 0 END AS INTEGER) AS label
FROM o JOIN {benchmark} r ON o.trade_date = r.trade_date
