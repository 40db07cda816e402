SELECT model_version, run_date, symbol, rank, COALESCE(weighted_score, 0) AS weighted,
       COALESCE(d1_score, 0) AS d1, COALESCE(d2_score, 0) AS d2
FROM {rankings} WHERE rank <= 20
