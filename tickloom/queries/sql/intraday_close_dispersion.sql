SELECT symbol, window_start::DATE AS trade_date, count(*) AS bar_count,
       stddev_samp(close_price) AS close_stddev,
       stddev_samp(close_price) / avg(close_price) * 100 AS close_cv_pct,
       quantile_cont(close_price, 0.05) AS close_p05, quantile_cont(close_price, 0.5) AS close_median,
       quantile_cont(close_price, 0.95) AS close_p95
FROM bars
GROUP BY ALL
