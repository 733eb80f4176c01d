WITH judged AS (
    SELECT *, (trade_time, cross_sequence, trade_id) AS turn,
           row_number() OVER (
               PARTITION BY trade_id
               ORDER BY trade_time DESC, received_at DESC, cross_sequence DESC, price DESC, quantity DESC,
                        taker_side DESC NULLS LAST, symbol DESC, is_block_trade DESC
           ) = 1 AND trade_id IS NOT NULL AND price > 0 AND quantity > 0
                 AND upper(taker_side) IN ('BUY', 'SELL') AS is_clean,
           is_clean AND epoch_ms(trade_time) >= '2024-01-30 13:50:00' AS is_recent
    FROM feed_items
    WHERE reason IS NULL
)
SELECT symbol, count(*) AS bronze_rows, count(*) FILTER (is_clean) AS silver_rows,
       count(DISTINCT trade_time // 60000) FILTER (is_clean) AS bar_count,
       arg_max(price, turn) FILTER (is_recent) AS last_price,
       (last_price / arg_min(price, turn) FILTER (is_recent) - 1) * 100 AS return_pct,
       sum(price * quantity) FILTER (is_recent) AS notional,
       sum(if(upper(taker_side) = 'BUY', quantity, 0)) FILTER (is_recent)
           / sum(quantity) FILTER (is_recent) * 100 AS buy_pressure_pct,
       count(*) FILTER (is_recent) AS trades
FROM judged
GROUP BY symbol
