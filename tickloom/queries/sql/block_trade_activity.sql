SELECT symbol, bucket_ts, block_trades, notional, close_price
FROM traded_hours
WHERE bucket_ts >= '2024-01-24' AND block_trades > 0
ORDER BY symbol, bucket_ts
