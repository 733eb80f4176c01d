SELECT symbol, date_trunc('hour', ts) AS bucket_ts, data_kind, avg(price) AS price
FROM timeline
GROUP BY ALL
ORDER BY symbol, bucket_ts, data_kind
