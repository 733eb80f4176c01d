SELECT symbol, date_trunc('hour', ts) AS bucket_ts, count(*) AS block_trades, sum(value) AS block_notional,
       arg_max(trade_id, (value, trade_id)) AS largest_trade_id, max(value) AS largest_notional
FROM clean_trades
WHERE is_block_trade
GROUP BY ALL
HAVING count(*) > 2
