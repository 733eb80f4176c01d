SELECT symbol, bucket_ts, notional, range_pct FROM traded_hours WHERE bucket_ts >= '2024-01-01'
