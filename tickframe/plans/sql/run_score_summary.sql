WITH top AS (
    SELECT model_version, run_date, CAST(COUNT(*) AS BIGINT) AS n_top, AVG(weighted_score) AS mean_top,
           quantile_cont(weighted_score, 0.5) AS median_top, MAX(weighted_score) AS max_top
    FROM {rankings} WHERE rank <= 30 GROUP BY model_version, run_date
), bottom AS (
    SELECT model_version, run_date, MIN(weighted_score) AS min_bottom FROM {rankings} GROUP BY model_version, run_date
)
SELECT t.model_version, t.run_date, n_top, mean_top, median_top, max_top, min_bottom
FROM top t JOIN bottom b ON t.model_version = b.model_version AND t.run_date = b.run_date
