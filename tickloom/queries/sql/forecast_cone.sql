SELECT symbol, date_trunc('hour', ds) AS bucket_ts, avg(y_forecast) AS forecast,
       avg(y_lower) AS lower_bound, avg(y_upper) AS upper_bound
FROM current_run
WHERE y_forecast > 0
GROUP BY ALL
ORDER BY symbol, bucket_ts
