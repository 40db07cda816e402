-- Members of index 000300 on its latest trading day, the 500 smallest symbols.
WITH as_of AS (SELECT MAX(trade_date) AS d FROM index_bars WHERE index_code = '000300'),
active AS (
    SELECT DISTINCT regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS symbol, in_date,
           NULLIF(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS name
    FROM index_members, as_of
    WHERE index_code = '000300' AND in_date <= as_of.d AND (out_date IS NULL OR out_date > as_of.d)
), named AS (
    SELECT symbol, name FROM (
        SELECT symbol, name, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY in_date DESC, name) AS rn
        FROM active WHERE name IS NOT NULL
    ) WHERE rn = 1
), symbols AS (SELECT DISTINCT symbol FROM active ORDER BY symbol LIMIT 500)
SELECT '000300' AS index_code, s.symbol, n.name FROM symbols s LEFT JOIN named n ON s.symbol = n.symbol
