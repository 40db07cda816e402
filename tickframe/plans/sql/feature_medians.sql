-- Exact medians of the finite 1- to 30-bar volume changes of bars before 2024-01-01.
WITH p AS (
    SELECT symbol, trade_date,
           last_value(volume IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_f
    FROM {daily_bars}
), lags AS (
    SELECT symbol, trade_date,
           COALESCE(CASE WHEN lag(v_f, 1) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 1) OVER w END - 1, 0) AS vol_chg_1,
           COALESCE(CASE WHEN lag(v_f, 2) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 2) OVER w END - 1, 0) AS vol_chg_2,
           COALESCE(CASE WHEN lag(v_f, 3) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 3) OVER w END - 1, 0) AS vol_chg_3,
           COALESCE(CASE WHEN lag(v_f, 4) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 4) OVER w END - 1, 0) AS vol_chg_4,
           COALESCE(CASE WHEN lag(v_f, 5) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 5) OVER w END - 1, 0) AS vol_chg_5,
           COALESCE(CASE WHEN lag(v_f, 6) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 6) OVER w END - 1, 0) AS vol_chg_6,
           COALESCE(CASE WHEN lag(v_f, 7) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 7) OVER w END - 1, 0) AS vol_chg_7,
           COALESCE(CASE WHEN lag(v_f, 8) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 8) OVER w END - 1, 0) AS vol_chg_8,
           COALESCE(CASE WHEN lag(v_f, 9) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 9) OVER w END - 1, 0) AS vol_chg_9,
           COALESCE(CASE WHEN lag(v_f, 10) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 10) OVER w END - 1, 0) AS vol_chg_10,
           COALESCE(CASE WHEN lag(v_f, 11) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 11) OVER w END - 1, 0) AS vol_chg_11,
           COALESCE(CASE WHEN lag(v_f, 12) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 12) OVER w END - 1, 0) AS vol_chg_12,
           COALESCE(CASE WHEN lag(v_f, 13) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 13) OVER w END - 1, 0) AS vol_chg_13,
           COALESCE(CASE WHEN lag(v_f, 14) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 14) OVER w END - 1, 0) AS vol_chg_14,
           COALESCE(CASE WHEN lag(v_f, 15) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 15) OVER w END - 1, 0) AS vol_chg_15,
           COALESCE(CASE WHEN lag(v_f, 16) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 16) OVER w END - 1, 0) AS vol_chg_16,
           COALESCE(CASE WHEN lag(v_f, 17) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 17) OVER w END - 1, 0) AS vol_chg_17,
           COALESCE(CASE WHEN lag(v_f, 18) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 18) OVER w END - 1, 0) AS vol_chg_18,
           COALESCE(CASE WHEN lag(v_f, 19) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 19) OVER w END - 1, 0) AS vol_chg_19,
           COALESCE(CASE WHEN lag(v_f, 20) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 20) OVER w END - 1, 0) AS vol_chg_20,
           COALESCE(CASE WHEN lag(v_f, 21) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 21) OVER w END - 1, 0) AS vol_chg_21,
           COALESCE(CASE WHEN lag(v_f, 22) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 22) OVER w END - 1, 0) AS vol_chg_22,
           COALESCE(CASE WHEN lag(v_f, 23) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 23) OVER w END - 1, 0) AS vol_chg_23,
           COALESCE(CASE WHEN lag(v_f, 24) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 24) OVER w END - 1, 0) AS vol_chg_24,
           COALESCE(CASE WHEN lag(v_f, 25) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 25) OVER w END - 1, 0) AS vol_chg_25,
           COALESCE(CASE WHEN lag(v_f, 26) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 26) OVER w END - 1, 0) AS vol_chg_26,
           COALESCE(CASE WHEN lag(v_f, 27) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 27) OVER w END - 1, 0) AS vol_chg_27,
           COALESCE(CASE WHEN lag(v_f, 28) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 28) OVER w END - 1, 0) AS vol_chg_28,
           COALESCE(CASE WHEN lag(v_f, 29) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 29) OVER w END - 1, 0) AS vol_chg_29,
           COALESCE(CASE WHEN lag(v_f, 30) OVER w = 0 THEN CASE WHEN v_f = 0 THEN NULL ELSE v_f * 'inf'::DOUBLE END
                         ELSE v_f / lag(v_f, 30) OVER w END - 1, 0) AS vol_chg_30
    FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), long AS (
    UNPIVOT (SELECT * FROM lags WHERE trade_date < DATE '2024-01-01') ON vol_chg_1, vol_chg_2, vol_chg_3, vol_chg_4, vol_chg_5, vol_chg_6, vol_chg_7, vol_chg_8, vol_chg_9, vol_chg_10, vol_chg_11, vol_chg_12, vol_chg_13, vol_chg_14, vol_chg_15, vol_chg_16, vol_chg_17, vol_chg_18, vol_chg_19, vol_chg_20, vol_chg_21, vol_chg_22, vol_chg_23, vol_chg_24, vol_chg_25, vol_chg_26, vol_chg_27, vol_chg_28, vol_chg_29, vol_chg_30 INTO NAME feature VALUE value
)
SELECT feature, COALESCE(quantile_cont(value, 0.5) FILTER (WHERE NOT isinf(value) AND NOT isnan(value)), 0) AS median,
       CAST(COUNT(value) FILTER (WHERE NOT isinf(value) AND NOT isnan(value)) AS BIGINT) AS n_values
FROM long GROUP BY feature
