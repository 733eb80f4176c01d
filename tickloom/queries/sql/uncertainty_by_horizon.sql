SELECT symbol,
       CASE WHEN minutes_to_end >= 1380 THEN '0-1h' WHEN minutes_to_end >= 1200 THEN '1-4h'
            WHEN minutes_to_end >= 720 THEN '4-12h' ELSE '12-24h' END AS horizon_bucket,
       avg((y_upper - y_lower) / y_forecast * 100) AS avg_width_pct,
       max((y_upper - y_lower) / y_forecast * 100) AS max_width_pct
FROM current_run
WHERE y_forecast > 0
GROUP BY symbol, horizon_bucket
ORDER BY symbol, min(ds)
