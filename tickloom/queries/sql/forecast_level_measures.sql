SELECT grain_minutes, issued_at, symbol, time_bucket(to_minutes(grain_minutes), ds) AS bucket_ts,
       avg(y_forecast) AS forecast, arg_min(y_forecast, ds) AS forecast_first,
       arg_max(y_forecast, ds) AS forecast_last, min(y_forecast) AS forecast_min,
       max(y_forecast) AS forecast_max, stddev_samp(y_forecast) AS forecast_stddev,
       forecast_last - forecast_first AS change_usd, change_usd / forecast_first * 100 AS change_pct,
       CASE WHEN change_usd > 0 THEN 'Alta' WHEN change_usd < 0 THEN 'Baixa' ELSE 'Neutro' END AS trend,
       count(*) AS points, epoch(max(ds) - min(ds)) / 60 AS span_minutes, span_minutes / 60 AS span_hours
FROM (SELECT *, unnest([30, 60, 240]) AS grain_minutes FROM forecasts WHERE y_forecast > 0)
GROUP BY grain_minutes, issued_at, symbol, bucket_ts
