WITH lines AS (
    SELECT payload_id, run_id, split_part(secid, '.', 2) AS sym, secid, requested_at,
           CAST(json_extract(body, '$.data.klines') AS VARCHAR[]) AS klines
    FROM kline_payloads
    WHERE json_valid(body) AND json_type(json_extract(body, '$.data.klines')) = 'ARRAY'
), fields AS (
    SELECT payload_id, run_id,
           CASE WHEN strpos(secid, '.') > 0 THEN substr(secid, strpos(secid, '.') + 1) END AS symbol,
           requested_at, i - 1 AS position, string_split(klines[i], ',') AS f
    FROM lines, range(1, len(klines) + 1) t(i)
)
SELECT payload_id, run_id, symbol, CAST(position AS INTEGER) AS position,
       CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS trade_date,
       TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[4] AS DOUBLE) AS high, TRY_CAST(f[5] AS DOUBLE) AS low,
       TRY_CAST(f[3] AS DOUBLE) AS close, TRY_CAST(f[6] AS DOUBLE) AS volume, requested_at
FROM fields
WHERE len(f) >= 6 AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
