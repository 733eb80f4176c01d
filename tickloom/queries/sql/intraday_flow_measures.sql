WITH sessions AS (
    SELECT symbol, bucket_ts::DATE AS trade_date, market_session, sum(volume) AS volume,
           sum(notional) AS notional, sum(trades)::BIGINT AS trades, sum(buy_volume) AS buy_volume,
           sum(sell_volume) AS sell_volume, sum(block_trades)::BIGINT AS block_trades
    FROM traded_hours
    GROUP BY ALL
)
SELECT * EXCLUDE (block_trades), (buy_volume - sell_volume) / volume AS taker_imbalance,
       buy_volume / volume * 100 AS buy_pressure_pct, sell_volume / volume * 100 AS sell_pressure_pct,
       block_trades, block_trades / trades * 100 AS block_share_pct, volume / trades AS avg_trade_size,
       trades / 15 AS trades_per_minute, volume * trades / 1000000 AS liquidity_score
FROM sessions
