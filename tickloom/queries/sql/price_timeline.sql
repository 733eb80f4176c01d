SELECT symbol, bucket_ts AS ts, 'Historico' AS data_kind, close_price AS price,
       NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
FROM quarter_hours
WHERE bucket_ts >= '2024-01-24 13:47:00'
UNION ALL
SELECT symbol, ds, 'Previsao', y_forecast, y_lower, y_upper FROM current_run WHERE y_forecast > 0
ORDER BY symbol, ts, data_kind
