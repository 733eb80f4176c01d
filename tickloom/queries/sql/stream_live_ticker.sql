SELECT symbol, trade_id AS last_trade_id, price AS last_price, ts AS last_trade_ts,
       ingested_at - trade_time AS lag_ms, ts < '2024-01-31 13:42:00' AS is_stale
FROM deliveries
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY trade_time DESC, cross_sequence DESC, trade_id DESC, ingested_at DESC, price DESC
) = 1
