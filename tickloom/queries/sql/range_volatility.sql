SELECT symbol, time_bucket(INTERVAL 4 HOUR, ts) AS bucket_ts,
       (max(price) - min(price)) / min(price) * 100 AS range_pct, max(price) - min(price) AS range_usd
FROM clean_trades
WHERE ts >= '2024-01-24'
GROUP BY ALL
ORDER BY symbol, bucket_ts
