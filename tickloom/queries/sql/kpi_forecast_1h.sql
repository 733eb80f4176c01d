SELECT symbol, avg(y_forecast) AS forecast, avg((y_upper - y_lower) / y_forecast * 100) AS band_width_pct
FROM current_run
WHERE y_forecast > 0 AND minutes_to_end >= 1380
GROUP BY symbol
