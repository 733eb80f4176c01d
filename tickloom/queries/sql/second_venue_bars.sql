SELECT symbol, date_trunc('minute', ts) AS window_start,
       arg_min(price, (trade_time, trade_id)) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, (trade_time, trade_id)) AS close_price,
       sum(quantity)::DECIMAL(28, 8) AS volume,
       sum(if(is_buyer_maker, 0, quantity))::DECIMAL(28, 8) AS buy_volume,
       sum(if(is_buyer_maker, quantity, 0))::DECIMAL(28, 8) AS sell_volume,
       sum(price::DECIMAL(19, 8) * quantity::DECIMAL(19, 8)) AS notional_usd, count(*) AS trade_count
FROM venue_trades
GROUP BY ALL
