WITH p AS (
    SELECT index_code, trade_date,
           last_value(CASE WHEN isnan(close) THEN NULL ELSE close END IGNORE NULLS)
               OVER (PARTITION BY index_code ORDER BY trade_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
    FROM index_bars
), w AS (
    SELECT *,
           CASE WHEN COUNT(close) OVER win = 20 THEN AVG(close) OVER win END AS m,
           CASE WHEN COUNT(close) OVER win = 20 THEN STDDEV_SAMP(close) OVER win END AS s
    FROM p
    WINDOW win AS (PARTITION BY index_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT index_code, trade_date, close,
       CAST(CASE WHEN close <= m - 1.5 * s THEN 0 WHEN close > m + 1.5 * s THEN 2 ELSE 1 END AS INTEGER) AS regime
FROM w
