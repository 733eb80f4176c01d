WITH tests AS (
    SELECT symbol, window_start::DATE::TIMESTAMP AS cutoff_ts, epoch(window_start - cutoff_ts) AS x,
           close_price AS actual
    FROM bars
    WHERE hour(window_start) < 2
),
fits AS (
    SELECT c.symbol, cutoff_ts, count(*) AS train_points, arg_max(close_price, window_start) AS last_close,
           regr_slope(close_price, epoch(window_start - cutoff_ts)) AS slope,
           regr_intercept(close_price, epoch(window_start - cutoff_ts)) AS intercept
    FROM (SELECT DISTINCT symbol, cutoff_ts FROM tests) c
    JOIN bars b ON b.symbol = c.symbol AND window_start >= cutoff_ts - INTERVAL 14 DAY AND window_start < cutoff_ts
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT symbol, cutoff_ts, train_points, count(*) AS test_points, avg(abs(intercept + slope * x - actual)) AS mae,
       avg(abs(intercept + slope * x - actual) / actual) * 100 AS mape_pct,
       avg(abs(last_close - actual)) AS naive_mae
FROM tests JOIN fits USING (symbol, cutoff_ts)
GROUP BY ALL
