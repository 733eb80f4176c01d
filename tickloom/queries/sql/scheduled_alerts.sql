WITH runs(refresh_no, cut, as_of) AS (
    VALUES (1, TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-24'),
           (2, TIMESTAMP '2024-01-31', TIMESTAMP '2024-01-31'),
           (3, TIMESTAMP 'infinity', TIMESTAMP '2024-01-31 13:47:00')
),
seen AS (
    SELECT *, (trade_time, cross_sequence, trade_id) AS turn
    FROM ranked_deliveries JOIN runs ON ingested_ts < cut
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY refresh_no, trade_id) AND is_valid
),
quarters AS (
    SELECT refresh_no, as_of, symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_ts,
           arg_max(price, turn) AS close_price,
           (sum(if(side = 'BUY', quantity, 0)) - sum(if(side = 'SELL', quantity, 0))) / sum(quantity) AS imbalance
    FROM seen
    GROUP BY ALL
),
whole_hours AS (
    SELECT refresh_no, symbol, date_trunc('hour', ts) AS bucket_ts, sum(quantity) AS volume,
           count(*) FILTER (is_block_trade) AS blocks
    FROM seen
    GROUP BY ALL
),
alerts(refresh_no, alert_name, symbol, alert_ts) AS (
    SELECT refresh_no, 'alert_price_outside_band', q.symbol, bucket_ts
    FROM quarters q JOIN forecasts f ON f.symbol = q.symbol AND ds = bucket_ts
    WHERE issued_at <= as_of AND issued_at < ds AND y_forecast > 0 AND y_lower IS NOT NULL AND y_upper IS NOT NULL
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY refresh_no, q.symbol, bucket_ts)
        AND (close_price > y_upper OR close_price < y_lower)
    UNION ALL
    SELECT refresh_no, 'alert_abnormal_volume', symbol, bucket_ts
    FROM whole_hours
    QUALIFY volume > 2 * avg(volume) OVER (
        PARTITION BY refresh_no, symbol ORDER BY bucket_ts
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
    UNION ALL
    SELECT refresh_no, 'alert_extreme_imbalance', symbol, bucket_ts FROM quarters WHERE abs(imbalance) > 0.5
    UNION ALL
    SELECT refresh_no, 'alert_block_trades', symbol, bucket_ts FROM whole_hours WHERE blocks > 2
    UNION ALL
    SELECT refresh_no, 'alert_stale_price', symbol, ts
    FROM seen
    WHERE ts <= as_of
    QUALIFY coalesce(lead(ts) OVER (PARTITION BY refresh_no, symbol ORDER BY ts), as_of) > ts + INTERVAL 5 MINUTE
    UNION ALL
    SELECT refresh_no, 'alert_lag_p95', symbol, date_trunc('hour', ingested_ts)
    FROM seen
    GROUP BY ALL
    HAVING count(*) FILTER (ingested_at - trade_time <= 5000) * 100 < count(*) * 95
),
previous AS (
    SELECT * REPLACE (refresh_no + 1 AS refresh_no) FROM alerts WHERE refresh_no < 3
)
SELECT *, 'raised' AS notice FROM (FROM alerts EXCEPT FROM previous)
UNION ALL
SELECT *, 'withdrawn' FROM (FROM previous EXCEPT FROM alerts)
