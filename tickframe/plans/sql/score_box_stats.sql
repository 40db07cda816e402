WITH groups AS (
    SELECT model_version, run_date, 'chunk_' || CAST((rank - 1) // 6 AS VARCHAR) AS group_name, weighted_score AS v
    FROM {rankings} WHERE rank <= 30
    UNION ALL
    SELECT model_version, run_date, 'top', weighted_score FROM {rankings} WHERE rank <= 30
    UNION ALL
    SELECT model_version, run_date, 'bottom', weighted_score FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, run_date ORDER BY weighted_score, symbol) AS b
        FROM {rankings}) WHERE b <= 10
), q AS (
    SELECT model_version, run_date, group_name, CAST(COUNT(*) AS BIGINT) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM groups GROUP BY ALL
)
SELECT q.model_version, q.run_date, q.group_name, n, q1, median, q3,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
FROM q JOIN groups g ON q.model_version = g.model_version AND q.run_date = g.run_date AND q.group_name = g.group_name
GROUP BY q.model_version, q.run_date, q.group_name, n, q1, median, q3
