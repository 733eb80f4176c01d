SELECT symbol, (forecast_last - forecast_first) / forecast_first * 100 AS change_pct,
       forecast_first, forecast_last,
       CASE WHEN change_pct > 0 THEN 'ALTA' WHEN change_pct < 0 THEN 'BAIXA' ELSE 'LATERAL' END AS trend
FROM (
    SELECT symbol, arg_min(y_forecast, ds) AS forecast_first, arg_max(y_forecast, ds) AS forecast_last
    FROM current_run
    WHERE y_forecast > 0
    GROUP BY symbol
)
