SELECT trade_id, symbol, price, quantity, side, is_block_trade, cross_sequence, trade_time AS trade_time_ms,
       ingested_at AS ingested_at_ms, ts AS trade_ts, ingested_ts, value AS notional_usd,
       ingested_at - trade_time AS lag_ms
FROM clean_trades
