WITH arrays AS (
    SELECT payload_id, run_id, regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS symbol, requested_at,
           CAST(json_extract(body, '$[*]') AS JSON[]) AS elems
    FROM quote_payloads
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), elems AS (
    SELECT payload_id, run_id, symbol, requested_at, i - 1 AS position, elems[i] AS e
    FROM arrays, range(1, len(elems) + 1) t(i)
)
SELECT payload_id, run_id, symbol, CAST(position AS INTEGER) AS position,
       CAST(try_strptime(e ->> 'day', '%Y-%m-%d') AS DATE) AS trade_date,
       TRY_CAST(e ->> 'open' AS DOUBLE) AS open, TRY_CAST(e ->> 'high' AS DOUBLE) AS high,
       TRY_CAST(e ->> 'low' AS DOUBLE) AS low, TRY_CAST(e ->> 'close' AS DOUBLE) AS close,
       TRY_CAST(e ->> 'volume' AS DOUBLE) AS volume, requested_at
FROM elems
WHERE regexp_full_match(e ->> 'day', '\d{4}-\d{2}-\d{2}') AND try_strptime(e ->> 'day', '%Y-%m-%d') IS NOT NULL
