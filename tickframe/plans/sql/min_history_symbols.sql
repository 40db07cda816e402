SELECT symbol, CAST(COUNT(*) AS BIGINT) AS n_bars, MAX(trade_date) AS last_date,
       CAST(COUNT(*) >= 30 AS INTEGER) AS eligible
FROM {daily_bars} GROUP BY symbol
