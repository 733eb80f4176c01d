SELECT trade_id, symbol, price, quantity, taker_side, trade_time, cross_sequence, is_block_trade, ingested_at,
       concat_ws(',', if(price > 0, NULL, 'valid_price'), if(quantity > 0, NULL, 'valid_quantity'),
                 if(side IN ('BUY', 'SELL'), NULL, 'valid_side'),
                 if(trade_id IS NOT NULL, NULL, 'not_null_trade_id')) AS failed_rules
FROM ranked_deliveries
WHERE (version_rank = 1 OR trade_id IS NULL) AND NOT is_valid
