WITH top AS (
    SELECT model_version, run_date, weighted_score AS v FROM {rankings} WHERE rank <= 30
), bottom AS (
    SELECT model_version, run_date, weighted_score AS v FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, run_date ORDER BY weighted_score, symbol) AS b
        FROM {rankings}) WHERE b <= 10
), vals AS (
    SELECT 'top_count' AS kind, 20 AS bins, * FROM top
    UNION ALL SELECT 'all_density', 30, * FROM top
    UNION ALL SELECT 'all_density', 30, * FROM bottom
), stats AS (
    SELECT kind, bins, model_version, run_date, MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n,
           (MAX(v) - MIN(v)) / ANY_VALUE(bins) AS w
    FROM vals GROUP BY ALL
), counted AS (
    SELECT v.kind, v.model_version, v.run_date,
           CAST(LEAST(CASE WHEN s.w > 0 THEN floor((v.v - s.lo) / s.w) + 1 ELSE 1 END, s.bins) AS INTEGER) AS bin,
           COUNT(*) AS c
    FROM vals v JOIN stats s ON v.kind = s.kind AND v.model_version = s.model_version AND v.run_date = s.run_date
    GROUP BY ALL
)
SELECT s.model_version, s.run_date, s.kind, CAST(g.bin AS INTEGER) AS bin,
       s.lo + (g.bin - 1) * s.w AS bin_lo, s.lo + g.bin * s.w AS bin_hi,
       CASE WHEN s.kind = 'top_count' THEN CAST(COALESCE(c.c, 0) AS DOUBLE)
            WHEN s.w > 0 THEN COALESCE(c.c, 0) / (s.n * s.w) END AS value
FROM stats s, range(1, s.bins + 1) g(bin)
LEFT JOIN counted c ON c.kind = s.kind AND c.model_version = s.model_version AND c.run_date = s.run_date
                   AND c.bin = g.bin
