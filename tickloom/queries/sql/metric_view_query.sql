SELECT symbol, data_kind, count(*) AS hours, avg(range_pct) AS avg_range_pct, max(range_pct) AS max_range_pct
FROM (
    SELECT symbol, data_kind, date_trunc('hour', ts), (max(price) - min(price)) / min(price) * 100 AS range_pct
    FROM timeline
    WHERE price > 0
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
ORDER BY symbol, data_kind
