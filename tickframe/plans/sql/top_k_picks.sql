SELECT model_version, run_date, symbol, name, weighted_score, rank FROM {rankings} r
WHERE rank <= 30 AND run_date = (SELECT MAX(run_date) FROM signal_log l WHERE l.model_version = r.model_version
                                 AND l.score IS NOT NULL AND NOT isnan(l.score))
