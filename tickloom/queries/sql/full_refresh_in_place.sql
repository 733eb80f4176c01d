WITH runs(refresh_no, cut, as_of) AS (
    VALUES (1, TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-24'),
           (2, TIMESTAMP '2024-01-31', TIMESTAMP '2024-01-31'),
           (3, TIMESTAMP 'infinity', TIMESTAMP '2024-01-31 13:47:00')
),
stored AS (
    SELECT *, date_trunc('minute', ts) AS bar_ts
    FROM ranked_deliveries JOIN runs ON ingested_ts < cut
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY refresh_no, trade_id)
        AND is_valid AND (refresh_no = 1 OR trade_time <= ingested_at)
)
SELECT refresh_no, symbol, count(*) AS silver_rows, count(*) FILTER (trade_time > ingested_at) AS negative_lag_rows,
       count(DISTINCT bar_ts) AS bar_count,
       CASE WHEN count(DISTINCT bar_ts) FILTER (bar_ts >= as_of - INTERVAL 14 DAY) < 3 THEN 0
            ELSE greatest(date_sub('minute', max(bar_ts), as_of + INTERVAL 2 HOUR) - 1, 0)
       END AS forecast_points,
       sum(quantity) AS volume, sum(value) AS notional_usd
FROM stored
GROUP BY refresh_no, as_of, symbol
