SELECT symbol, bucket_ts,
       sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY bucket_ts) AS cumulative_delta
FROM traded_hours
WHERE bucket_ts >= '2024-01-24'
ORDER BY symbol, bucket_ts
