SELECT symbol, bucket_ts, volume / trades AS avg_trade_size, trades
FROM traded_hours
WHERE bucket_ts >= '2024-01-24'
ORDER BY symbol, bucket_ts
