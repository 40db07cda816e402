-- At every moment a delivery arrives, the bar is the best delivery so far of the feed that then counts;
-- moments with unchanged values are merged.
WITH feed AS (
    SELECT regexp_replace(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^(?i)(sh|sz)', '') AS symbol,
           trade_date, source, received_at,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM bar_feed
    WHERE trade_date IS NOT NULL AND received_at IS NOT NULL AND source IS NOT NULL
), takeover AS (
    SELECT symbol, MIN(received_at) AS since FROM feed WHERE source = 'primary' GROUP BY symbol
), counting AS (
    SELECT feed.*, since FROM feed LEFT JOIN takeover USING (symbol)
    WHERE source = 'primary' OR since IS NULL OR received_at < since
), arrivals AS (
    SELECT * FROM counting
    QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, trade_date, received_at
                               ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                                        high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST) = 1
), changes AS (
    SELECT *, (source, open, high, low, close, volume, amount) AS bar FROM arrivals
    WINDOW moments AS (PARTITION BY symbol, trade_date ORDER BY received_at)
    QUALIFY LAG(received_at) OVER moments IS NULL OR bar IS DISTINCT FROM LAG(bar) OVER moments
)
SELECT symbol, trade_date, received_at AS valid_from,
       COALESCE(LEAD(received_at) OVER (PARTITION BY symbol, trade_date, source = 'primary' ORDER BY received_at),
                CASE WHEN source <> 'primary' THEN since END) AS valid_to,
       source, open, high, low, close, volume, amount
FROM changes
