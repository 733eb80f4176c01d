SELECT frame_id, item_index, trade_id, symbol, price, quantity, taker_side, trade_time, cross_sequence,
       is_block_trade, received_at AS ingested_at
FROM feed_items
WHERE reason IS NULL
