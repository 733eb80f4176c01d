SELECT trade_id, symbol, price, quantity, value AS notional_usd, side, trade_time AS trade_time_ms,
       ts AS trade_ts, ingested_at AS ingested_at_ms, ingested_ts, cross_sequence, is_block_trade
FROM clean_trades
