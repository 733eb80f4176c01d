SELECT symbol, (arg_max(close_price, bucket_ts) / arg_min(open_price, bucket_ts) - 1) * 100 AS change_pct,
       sum(notional) AS notional, sum(trades)::BIGINT AS trades,
       avg((high_price - low_price) / low_price * 100) AS avg_range_pct,
       sum(block_trades)::BIGINT AS block_trades
FROM quarter_hours
WHERE bucket_ts >= '2024-01-30 13:47:00'
GROUP BY symbol
