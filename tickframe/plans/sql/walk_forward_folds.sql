WITH horizon AS (
    SELECT symbol, trade_date, LEAD(trade_date, 14) OVER (PARTITION BY symbol ORDER BY trade_date) AS horizon_date
    FROM {daily_bars}
), labelled AS (
    SELECT l.symbol, l.trade_date, h.horizon_date
    FROM {labels} l JOIN horizon h ON l.symbol = h.symbol AND l.trade_date = h.trade_date
    WHERE l.label IS NOT NULL
), dates AS (
    SELECT trade_date, ROW_NUMBER() OVER (ORDER BY trade_date) - 1 AS pos, COUNT(*) OVER () AS n
    FROM (SELECT DISTINCT trade_date FROM labelled)
), folds AS (
    SELECT f.fold, d.n - (10 - f.fold) * (d.n // 11) AS vs, d.n - (9 - f.fold) * (d.n // 11) AS ve
    FROM range(10) f(fold), (SELECT DISTINCT n FROM dates) d
), fold_dates AS (
    SELECT f.fold, f.vs, f.ve, d.trade_date AS valid_date FROM folds f LEFT JOIN dates d ON d.pos = f.vs
)
SELECT CAST(fd.fold AS INTEGER) AS fold, l.symbol, l.trade_date,
       CASE WHEN d.pos >= fd.vs AND d.pos < fd.ve THEN 'valid' ELSE 'train' END AS role
FROM labelled l JOIN dates d ON l.trade_date = d.trade_date, fold_dates fd
WHERE (d.pos >= fd.vs AND d.pos < fd.ve) OR (d.pos < fd.vs AND l.horizon_date < fd.valid_date)
