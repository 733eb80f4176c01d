SELECT symbol, time_bucket(INTERVAL 4 HOUR, ts) AS bucket_ts, arg_min(price, turn) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, turn) AS close_price
FROM clean_trades
WHERE ts >= '2024-01-24'
GROUP BY ALL
ORDER BY symbol, bucket_ts
