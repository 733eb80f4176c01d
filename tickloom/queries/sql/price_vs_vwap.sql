SELECT symbol, bucket_ts, close_price, notional / volume AS vwap, (close_price - vwap) / vwap * 100 AS gap_pct
FROM traded_hours
WHERE bucket_ts >= '2024-01-28'
ORDER BY symbol, bucket_ts
