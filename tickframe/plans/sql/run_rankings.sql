WITH s AS (
    SELECT model_version, run_date, symbol, signal_date, score FROM (
        SELECT model_version, run_date, regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS symbol,
               signal_date, score,
               ROW_NUMBER() OVER (PARTITION BY model_version, run_date,
                                               regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), signal_date
                                  ORDER BY emitted_at DESC, signal_id DESC) AS rn
        FROM signal_log WHERE score IS NOT NULL AND NOT isnan(score)
    ) WHERE rn = 1
), recent AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, run_date, symbol ORDER BY signal_date DESC) AS newest
    FROM s
), slots AS (
    SELECT *, COUNT(*) OVER (PARTITION BY model_version, run_date, symbol) AS n,
           COUNT(*) OVER (PARTITION BY model_version, run_date, symbol) - newest + 1 AS slot
    FROM recent WHERE newest <= 3
), blended AS (
    SELECT model_version, run_date, symbol,
           SUM(score * CASE WHEN n = 3 THEN [0.1, 0.2, 0.7][slot] WHEN n = 2 THEN [0.2, 0.8][slot] ELSE 1.0 END)
               AS weighted_score,
           MAX(score) FILTER (WHERE slot = 1) AS d1_score, MAX(strftime(signal_date, '%m-%d')) FILTER (WHERE slot = 1) AS d1_date,
           MAX(score) FILTER (WHERE slot = 2) AS d2_score, MAX(strftime(signal_date, '%m-%d')) FILTER (WHERE slot = 2) AS d2_date,
           MAX(score) FILTER (WHERE slot = 3) AS d3_score, MAX(strftime(signal_date, '%m-%d')) FILTER (WHERE slot = 3) AS d3_date
    FROM slots GROUP BY model_version, run_date, symbol
)
SELECT b.model_version, b.run_date, b.symbol, COALESCE(n.name, 'unknown') AS name, b.weighted_score,
       d1_score, d1_date, d2_score, d2_date, d3_score, d3_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY b.model_version, b.run_date ORDER BY b.weighted_score DESC, b.symbol)
            AS INTEGER) AS rank
FROM blended b
LEFT JOIN (SELECT s.symbol, n.name FROM (SELECT DISTINCT symbol FROM {daily_bars}) s
           JOIN {names} n ON s.symbol = n.symbol) n ON b.symbol = n.symbol
