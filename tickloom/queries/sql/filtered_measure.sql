SELECT symbol, window_start::DATE AS trade_date, sum(notional_usd) AS notional,
       sum(notional_usd) FILTER (close_price > open_price) AS rising_notional,
       sum(notional_usd) FILTER (block_trade_count > 0) AS block_minute_notional
FROM bars
GROUP BY ALL
