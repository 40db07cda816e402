SELECT model_version, run_date,
       string_agg('股票代码: ' || symbol || ', 股票名称: ' || name, chr(10) ORDER BY rank) AS digest
FROM {rankings} WHERE rank <= 5 GROUP BY model_version, run_date
