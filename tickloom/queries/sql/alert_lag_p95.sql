WITH ranked AS (
    SELECT symbol, date_trunc('hour', ingested_ts) AS bucket_ts, ingested_at - trade_time AS lag_ms,
           count(*) OVER (PARTITION BY symbol, bucket_ts ORDER BY lag_ms) AS at_or_below,
           count(*) OVER (PARTITION BY symbol, bucket_ts) AS trades
    FROM clean_trades
)
SELECT symbol, bucket_ts, trades, min(lag_ms) AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM ranked
WHERE at_or_below * 100 >= trades * 95
GROUP BY ALL
HAVING min(lag_ms) > 5000
