WITH s AS ({scores}),
dates AS (
    SELECT model_version, signal_date FROM (
        SELECT model_version, signal_date,
               ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY signal_date) - 1 AS pos
        FROM (SELECT DISTINCT model_version, signal_date FROM s)
    ) WHERE pos % 7 = 0 AND pos < 2100
), best AS (
    SELECT * FROM (
        SELECT s.*, ROW_NUMBER() OVER (PARTITION BY s.model_version, s.signal_date ORDER BY s.score DESC, s.symbol) AS rn
        FROM s JOIN dates d ON s.model_version = d.model_version AND s.signal_date = d.signal_date
    ) WHERE rn = 1
)
SELECT b.model_version, b.signal_date, b.symbol, COALESCE(n.name, 'unknown') AS name, b.score, l.fwd_ret
FROM best b
LEFT JOIN {labels} l ON b.symbol = l.symbol AND b.signal_date = l.trade_date
LEFT JOIN (SELECT s.symbol, n.name FROM (SELECT DISTINCT symbol FROM {daily_bars}) s
           JOIN {names} n ON s.symbol = n.symbol) n ON b.symbol = n.symbol
