-- Benchmark index return over the next 14 index rows, where it exists.
SELECT trade_date, benchmark_ret FROM (
    SELECT trade_date,
           LEAD(close, 14) OVER (ORDER BY trade_date) / close - 1 AS benchmark_ret
    FROM index_bars WHERE index_code = '000300'
) WHERE benchmark_ret IS NOT NULL AND NOT isnan(benchmark_ret)
