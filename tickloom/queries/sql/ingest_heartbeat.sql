SELECT symbol, date_trunc('minute', ingested_ts) AS window_start, count(*) AS window_count,
       count(*) / 60 AS rate_per_s,
       sum(count(*)) OVER (PARTITION BY symbol ORDER BY window_start)::BIGINT AS total_sent,
       first(trade_id ORDER BY arrival) AS first_trade_id,
       first(ingested_at - trade_time ORDER BY arrival) AS first_lag_ms,
       last(trade_id ORDER BY arrival) AS last_trade_id,
       last(ingested_at - trade_time ORDER BY arrival) AS last_lag_ms
FROM (
    SELECT *, rank() OVER (ORDER BY ingested_at, trade_time, cross_sequence, trade_id NULLS FIRST) AS arrival
    FROM deliveries
)
GROUP BY symbol, window_start
