-- The benchmark's rows with close carried forward and its strict 10-row mean.
SELECT trade_date, c_f AS index_close,
       CASE WHEN COUNT(c_f) OVER w10 = 10 THEN AVG(c_f) OVER w10 END AS index_mean_10
FROM (
    SELECT trade_date,
           last_value(CASE WHEN isnan(close) THEN NULL ELSE close END IGNORE NULLS)
               OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_f
    FROM index_bars WHERE index_code = '000300'
)
WINDOW w10 AS (ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
