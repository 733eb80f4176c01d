SELECT symbol, bucket_ts, trades / 15 AS trades_per_minute, trades
FROM traded_hours
WHERE bucket_ts >= '2024-01-28'
ORDER BY symbol, bucket_ts
