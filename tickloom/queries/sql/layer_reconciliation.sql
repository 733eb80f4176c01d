SELECT symbol, ts::DATE AS trade_date, count(*) AS bronze_rows, count(*) - count(trade_id) AS null_id_rows,
       count(trade_id) FILTER (version_rank > 1) AS superseded_rows,
       count(trade_id) FILTER (version_rank = 1 AND NOT is_valid) AS invalid_rows,
       count(*) FILTER (version_rank = 1 AND is_valid) AS silver_rows,
       count(DISTINCT trade_time // 60000) FILTER (version_rank = 1 AND is_valid) AS bar_count,
       silver_rows AS bar_trades
FROM ranked_deliveries
GROUP BY symbol, trade_date
