SELECT s.symbol, COALESCE(n.name, 'unknown') AS name
FROM (SELECT DISTINCT symbol FROM {daily_bars}) s
LEFT JOIN {names} n ON s.symbol = n.symbol
