SELECT symbol, trade_date,
       CASE WHEN COUNT(*) OVER () <= 1 THEN 0.9
            ELSE 0.9 + 0.2 * (ROW_NUMBER() OVER (ORDER BY trade_date, symbol) - 1) / (COUNT(*) OVER () - 1) END AS weight
FROM {labels} WHERE label IS NOT NULL
