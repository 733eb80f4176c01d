SELECT symbol, bucket_ts, notional
FROM traded_hours
WHERE bucket_ts >= '2024-01-24'
ORDER BY symbol, bucket_ts
