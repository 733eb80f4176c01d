SELECT symbol, bucket_ts, buy_volume, sell_volume, 0 - sell_volume AS sell_volume_neg,
       buy_volume - sell_volume AS net_volume
FROM quarter_hours
WHERE bucket_ts >= '2024-01-30 13:47:00'
ORDER BY symbol, bucket_ts
