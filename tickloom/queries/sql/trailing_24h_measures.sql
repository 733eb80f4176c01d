SELECT symbol, bucket_ts, sum(volume) OVER last_day AS volume, sum(trades) OVER last_day::BIGINT AS trades,
       sum(notional) OVER last_day / sum(volume) OVER last_day AS vwap,
       max(high_price) OVER last_day AS high_price, min(low_price) OVER last_day AS low_price,
       (close_price / first_value(open_price) OVER last_day - 1) * 100 AS return_pct
FROM quarter_hours
WINDOW last_day AS (PARTITION BY symbol ORDER BY bucket_ts RANGE INTERVAL 1425 MINUTE PRECEDING)
