WITH m AS (
    SELECT s.model_version, s.score, l.label
    FROM {scores} s JOIN {labels} l ON s.symbol = l.symbol AND s.signal_date = l.trade_date
    WHERE l.label IS NOT NULL
), pairs AS (
    SELECT p.model_version,
           SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
           COUNT(*) AS n_pairs
    FROM m p JOIN m n ON p.model_version = n.model_version AND p.label = 1 AND n.label = 0
    GROUP BY p.model_version
)
SELECT m.model_version, CAST(COUNT(*) AS BIGINT) AS n_rows,
       AVG(CAST(CAST(m.score > 0.5 AS INTEGER) = m.label AS DOUBLE)) AS accuracy,
       ANY_VALUE(pairs.wins / pairs.n_pairs) AS auc,
       AVG(-(m.label * ln(LEAST(GREATEST(m.score, 1e-15), 1 - 1e-15))
             + (1 - m.label) * ln(1 - LEAST(GREATEST(m.score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM m LEFT JOIN pairs ON m.model_version = pairs.model_version
GROUP BY m.model_version
