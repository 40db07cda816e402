SELECT b.symbol, b.trade_date,
       (SELECT MAX(i.trade_date) FROM index_bars i
        WHERE i.index_code = '000300' AND i.close IS NOT NULL AND NOT isnan(i.close)
          AND i.trade_date <= b.trade_date) AS index_date,
       (SELECT arg_max(i.close, i.trade_date) FROM index_bars i
        WHERE i.index_code = '000300' AND i.close IS NOT NULL AND NOT isnan(i.close)
          AND i.trade_date <= b.trade_date) AS index_close
FROM {daily_bars} b
