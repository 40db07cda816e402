SELECT b.symbol, b.trade_date, r.benchmark_ret
FROM {daily_bars} b JOIN {benchmark} r ON b.trade_date = r.trade_date
