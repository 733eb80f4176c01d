SELECT date_trunc('hour', ingested_ts) AS load_ts, count(*) AS row_count,
       count(*) - count(trade_id) AS violations, if(violations > 0, 'failed', 'published') AS load_status,
       if(violations > 0, 0, count(*) FILTER (is_valid)) AS published_rows
FROM deliveries
GROUP BY load_ts
