WITH cells AS (
    SELECT 'open' AS column_name, open AS x FROM bar_feed
    UNION ALL SELECT 'high', high FROM bar_feed
    UNION ALL SELECT 'low', low FROM bar_feed
    UNION ALL SELECT 'close', close FROM bar_feed
    UNION ALL SELECT 'volume', volume FROM bar_feed
    UNION ALL SELECT 'amount', amount FROM bar_feed
), per_column AS (
    SELECT column_name,
           COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE x IS NULL OR isnan(x)) AS n_missing,
           COUNT(*) FILTER (WHERE isinf(x)) AS n_inf,
           COUNT(*) FILTER (WHERE abs(x) > 1e6 AND NOT isnan(x)) AS n_large
    FROM cells GROUP BY column_name
)
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_missing AS BIGINT) AS n_missing,
       n_missing / n_rows AS missing_share, CAST(n_inf AS BIGINT) AS n_inf, n_inf > 0 AS any_inf,
       n_large > 0 AS any_large,
       CAST(SUM(n_missing) OVER () AS BIGINT) AS total_missing,
       SUM(n_missing) OVER () / (6.0 * n_rows) AS total_missing_share
FROM per_column
