SELECT symbol, arg_max(price, turn) AS current_price, (sum(bought) - sum(sold)) / sum(quantity) AS sentiment
FROM clean_trades
WHERE ts >= '2024-01-31 13:00:00'
GROUP BY symbol
