SELECT symbol, hour(bucket_ts)::INT AS hour_utc, avg(notional) AS avg_notional,
       avg(range_pct) AS avg_range_pct, avg(trades) AS avg_trades
FROM traded_hours
WHERE bucket_ts >= '2024-01-01'
GROUP BY ALL
