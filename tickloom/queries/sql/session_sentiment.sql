SELECT symbol, market_session, (sum(buy_volume) - sum(sell_volume)) / sum(volume) AS taker_imbalance,
       sum(notional) AS notional, sum(block_trades)::BIGINT AS block_trades
FROM traded_hours
WHERE bucket_ts >= '2024-01-24'
GROUP BY ALL
ORDER BY symbol, notional DESC, market_session
