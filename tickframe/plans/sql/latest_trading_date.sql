SELECT index_code,
       MAX(trade_date) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS latest_date,
       CAST(COUNT(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS BIGINT) AS n_days
FROM index_bars GROUP BY index_code
