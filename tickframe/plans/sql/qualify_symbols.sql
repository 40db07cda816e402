SELECT DISTINCT symbol,
       CASE WHEN starts_with(symbol, '6') THEN 'sh' ELSE 'sz' END || symbol AS quote_code,
       CASE WHEN starts_with(symbol, '6') THEN '1.' ELSE '0.' END || symbol AS secid
FROM {daily_bars}
