WITH shown AS (
    SELECT DISTINCT symbol, 'figures' AS item FROM clean_trades WHERE ts >= '2024-01-30 13:50:00'
    UNION ALL
    SELECT symbol, 'history' FROM quarter_hours WHERE bucket_ts >= '2024-01-24 13:47:00'
    UNION ALL
    SELECT symbol, if(y_upper - y_lower IS NULL, 'point', 'band') FROM current_run WHERE y_forecast > 0
    UNION ALL
    SELECT symbol, 'flow' FROM quarter_hours WHERE bucket_ts >= '2024-01-30 13:47:00'
    UNION ALL
    SELECT symbol, 'lookback'
    FROM (SELECT symbol, time_bucket(INTERVAL 5 MINUTE, max(ts)) AS newest FROM clean_trades GROUP BY symbol)
    JOIN lookbacks ON newest >= TIMESTAMP '2024-01-31 13:47:00' - to_minutes(least(minutos, 1440))
)
SELECT symbol, bool_or(item = 'figures') AS has_kpis, count(*) FILTER (item = 'history') AS history_points,
       count(*) FILTER (item IN ('point', 'band')) AS forecast_points,
       count(*) FILTER (item = 'band') AS band_points, count(*) FILTER (item = 'flow') AS flow_rows,
       count(*) FILTER (item = 'lookback') AS lookback_rows,
       has_kpis AND history_points > 0 AND band_points > 0 AND flow_rows > 0
           AND lookback_rows = (SELECT count(*) FROM lookbacks) AS passed
FROM shown
GROUP BY symbol
