SELECT symbol, arg_max(price, turn) AS last_price,
       (last_price - arg_min(price, turn)) / arg_min(price, turn) * 100 AS return_pct,
       sum(value) AS notional, sum(bought) / sum(quantity) * 100 AS buy_pressure_pct,
       sum(sold) / sum(quantity) * 100 AS sell_pressure_pct, count(*) AS trades
FROM clean_trades
WHERE ts >= '2024-01-30 13:50:00'
GROUP BY symbol
