SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       AVG(CAST(fwd_ret > 0.10 AS DOUBLE)) AS share_up,
       AVG(CAST(fwd_ret > -0.05 AND fwd_ret <= 0.10 AS DOUBLE)) AS share_mid,
       AVG(CAST(fwd_ret <= -0.05 AS DOUBLE)) AS share_down,
       AVG(CAST(drawdown <= -0.10 AS DOUBLE)) AS share_deep_dd,
       AVG(CAST(COALESCE(label = 1, false) AS DOUBLE)) AS share_label_1,
       AVG(CAST(COALESCE(label = 0, false) AS DOUBLE)) AS share_label_0,
       AVG(CAST(label IS NULL AS DOUBLE)) AS share_label_null
FROM {labels}
