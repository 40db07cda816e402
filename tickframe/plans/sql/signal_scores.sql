-- Latest emission per (model_version, symbol, signal_date), ties to the greater signal_id.
SELECT model_version, symbol, signal_date, score FROM (
    SELECT model_version, regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS symbol, signal_date, score,
           ROW_NUMBER() OVER (PARTITION BY model_version, regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                                           signal_date
                              ORDER BY emitted_at DESC, signal_id DESC) AS rn
    FROM signal_log WHERE score IS NOT NULL AND NOT isnan(score)
) WHERE rn = 1
