SELECT h.symbol, h.bucket_ts, h.volume, avg(earlier.volume) AS mean_volume, h.volume / mean_volume AS volume_ratio
FROM traded_hours h
JOIN traded_hours earlier ON earlier.symbol = h.symbol
    AND earlier.bucket_ts >= h.bucket_ts - INTERVAL 168 HOUR AND earlier.bucket_ts < h.bucket_ts
GROUP BY h.symbol, h.bucket_ts, h.volume
HAVING h.volume > 2 * mean_volume
