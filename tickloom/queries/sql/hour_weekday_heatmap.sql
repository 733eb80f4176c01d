SELECT symbol, hour(bucket_ts)::INT AS hour_utc, dayofweek(bucket_ts)::INT + 1 AS weekday_no,
       sum(notional) AS notional, avg(range_pct) AS avg_range_pct
FROM traded_hours
WHERE bucket_ts >= '2024-01-01'
GROUP BY ALL
