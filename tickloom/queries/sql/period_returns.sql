SELECT symbol, time_bucket(INTERVAL 4 HOUR, ts) AS bucket_ts,
       (arg_max(price, turn) - arg_min(price, turn)) / arg_min(price, turn) * 100 AS return_pct
FROM clean_trades
WHERE ts >= '2024-01-24'
GROUP BY ALL
ORDER BY symbol, bucket_ts
