WITH old_rows AS (
    SELECT symbol, date_trunc('minute', ts) AS window_start,
           trade_id, trade_time, cross_sequence, price, quantity, side, is_block_trade
    FROM trades_before_last_load
),
new_rows AS (
    SELECT symbol, date_trunc('minute', ts) AS window_start,
           trade_id, trade_time, cross_sequence, price, quantity, side, is_block_trade
    FROM clean_trades
),
changed AS (
    SELECT symbol, window_start FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION
    SELECT symbol, window_start FROM (FROM new_rows EXCEPT FROM old_rows)
)
SELECT CASE WHEN had_trades IS NULL THEN 'insert' WHEN trade_count IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       bars.* EXCLUDE (window_start, window_end, symbol)
FROM changed
LEFT JOIN bars USING (symbol, window_start)
LEFT JOIN (SELECT DISTINCT symbol, window_start, true AS had_trades FROM old_rows) USING (symbol, window_start)
