SELECT model_version, run_date, symbol, name, weighted_score, bottom_rank FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY model_version, run_date ORDER BY weighted_score, symbol) AS INTEGER)
               AS bottom_rank
    FROM {rankings} r
    WHERE run_date = (SELECT MAX(run_date) FROM signal_log l WHERE l.model_version = r.model_version
                      AND l.score IS NOT NULL AND NOT isnan(l.score))
) WHERE bottom_rank <= 10
