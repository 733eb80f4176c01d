WITH source_points AS (
    SELECT 'intraday' AS view_name, symbol, window_start AS ts, false AS is_forecast, close_price AS price
    FROM bars
    UNION ALL
    SELECT 'forecast', symbol, ds, true, y_forecast FROM current_run WHERE y_forecast > 0
    UNION ALL
    SELECT 'timeline', symbol, ts, data_kind = 'Previsão', price FROM timeline
)
SELECT view_name, symbol, count(*) AS source_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(price, (ts, is_forecast)) AS last_price
FROM source_points
GROUP BY ALL
