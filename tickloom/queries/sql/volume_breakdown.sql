SELECT symbol, bucket_ts, buy_volume, sell_volume, volume
FROM traded_hours
WHERE bucket_ts >= '2024-01-30'
ORDER BY symbol, bucket_ts
