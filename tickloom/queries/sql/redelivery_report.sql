SELECT trade_id, count(*) AS deliveries,
       count(DISTINCT (symbol, price, quantity, taker_side, trade_time, cross_sequence, is_block_trade))
           AS versions,
       min(ingested_at) AS first_ingested_ms, max(ingested_at) AS last_ingested_ms,
       max(ingested_at) - min(ingested_at) > 300000 AS over_five_minutes
FROM bronze_trades
WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING count(*) > 1
