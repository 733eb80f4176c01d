SELECT symbol, bucket_ts, high_price, low_price, notional / volume AS vwap
FROM traded_hours
WHERE bucket_ts >= '2024-01-28'
ORDER BY symbol, bucket_ts
