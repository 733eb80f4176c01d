SELECT symbol, date_trunc('hour', ds) AS bucket_ts, avg(y_upper - y_lower) AS band_width,
       avg(y_forecast) AS forecast
FROM current_run
WHERE y_forecast > 0
GROUP BY ALL
ORDER BY symbol, bucket_ts
