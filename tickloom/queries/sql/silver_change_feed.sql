WITH old_rows AS (
    SELECT trade_id, symbol, price, quantity, side, trade_time AS trade_time_ms,
           ingested_at AS ingested_at_ms, cross_sequence, is_block_trade
    FROM trades_before_last_load
),
new_rows AS (
    SELECT trade_id, symbol, price, quantity, side, trade_time AS trade_time_ms,
           ingested_at AS ingested_at_ms, cross_sequence, is_block_trade
    FROM clean_trades
)
SELECT trade_id, if(trade_id IN (SELECT trade_id FROM new_rows), 'update_preimage', 'delete') AS change_type,
       * EXCLUDE (trade_id)
FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT trade_id, if(trade_id IN (SELECT trade_id FROM old_rows), 'update_postimage', 'insert'),
       * EXCLUDE (trade_id)
FROM (FROM new_rows EXCEPT FROM old_rows)
