WITH m AS (
    SELECT s.model_version, CAST(year(s.signal_date) AS INTEGER) AS year, s.symbol, s.signal_date, s.score,
           l.fwd_ret, l.benchmark_ret
    FROM {scores} s JOIN {labels} l ON s.symbol = l.symbol AND s.signal_date = l.trade_date
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, year ORDER BY score DESC, symbol, signal_date) AS pos,
           COUNT(*) OVER (PARTITION BY model_version, year) AS n
    FROM m
), picked AS (
    SELECT *, fwd_ret - 0.0001 - benchmark_ret AS x FROM ranked WHERE pos <= floor(0.1 * n)
), agg AS (
    SELECT model_version, year, COUNT(*) AS k, AVG(x) AS mean_x, AVG(CAST(x > 0 AS DOUBLE)) AS win,
           STDDEV_SAMP(x) AS sd, STDDEV_SAMP(benchmark_ret) AS bsd
    FROM picked GROUP BY model_version, year
), groups AS (SELECT DISTINCT model_version, year FROM m)
SELECT g.model_version, g.year,
       COALESCE(mean_x, 0) AS excess_return, COALESCE(win, 0) AS win_rate, COALESCE(win, 0) AS hit_rate,
       COALESCE(mean_x * 18, 0) AS annualized_excess,
       COALESCE(CASE WHEN k > 1 THEN sd * sqrt(18) ELSE 0 END, 0) AS annual_volatility,
       COALESCE(CASE WHEN k > 1 AND sd * sqrt(18) > 0 THEN mean_x * 18 / (sd * sqrt(18)) ELSE 0 END, 0) AS sharpe_ratio,
       COALESCE(CASE WHEN k > 1 THEN CASE WHEN bsd * sqrt(18) > 0 THEN mean_x * 18 / (bsd * sqrt(18)) ELSE 0 END
                     ELSE mean_x * 18 / 0.07 END, 0) AS treynor_ratio,
       CAST(COALESCE(k, 0) AS BIGINT) AS num_trades, 18.0 AS periods_per_year
FROM groups g LEFT JOIN agg a ON g.model_version = a.model_version AND g.year = a.year
