SELECT symbol, '1h' AS janela, arg_min(price, turn) AS open_price, arg_max(price, turn) AS close_price,
       (close_price - open_price) / open_price * 100 AS return_pct, sum(quantity) AS volume,
       CASE WHEN close_price > open_price THEN 'Bullish'
            WHEN close_price < open_price THEN 'Bearish' ELSE 'Doji' END AS candle_type
FROM clean_trades
WHERE ts >= '2024-01-31 13:00:00'
GROUP BY symbol
