WITH second_quarters AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_ts,
           arg_max(price, (trade_time, trade_id))::DOUBLE AS second_close,
           sum(quantity)::DOUBLE AS second_volume
    FROM venue_trades
    GROUP BY ALL
)
SELECT symbol, bucket_ts, close_price, second_close, (second_close - close_price) / close_price * 100 AS gap_pct,
       second_volume / (volume + second_volume) * 100 AS second_share_pct
FROM quarter_hours JOIN second_quarters USING (symbol, bucket_ts)
