SELECT model_version, run_date, symbol,
       (weighted_score - MIN(weighted_score) OVER run)
           / (MAX(weighted_score) OVER run - MIN(weighted_score) OVER run + 1e-8) AS norm_score
FROM {rankings} WINDOW run AS (PARTITION BY model_version, run_date)
