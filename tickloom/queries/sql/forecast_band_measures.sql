SELECT issued_at, symbol, ds::DATE AS forecast_date, avg(y_forecast) AS forecast,
       avg(y_lower) AS lower_bound, avg(y_upper) AS upper_bound, avg(y_upper - y_lower) AS band_width,
       avg((y_upper - y_lower) / y_forecast * 100) AS band_width_pct,
       100 - band_width_pct AS confidence_score, (upper_bound - forecast) / forecast * 100 AS upside_pct,
       (forecast - lower_bound) / forecast * 100 AS downside_pct,
       (upper_bound - forecast) / nullif(forecast - lower_bound, 0) AS risk_asymmetry
FROM forecasts
WHERE y_forecast > 0
GROUP BY issued_at, symbol, forecast_date
