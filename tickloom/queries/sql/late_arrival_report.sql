WITH scheduled AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ingested_ts) AS refresh_ts FROM deliveries),
watermarks AS (
    SELECT refresh_ts,
           max(max(trade_time)) OVER (ORDER BY refresh_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 300000 AS watermark_ms
    FROM scheduled
    GROUP BY refresh_ts
),
judged AS (
    SELECT *, coalesce(trade_time <= watermark_ms, false) AS is_late,
           bool_and(is_late) OVER trade AND refresh_ts = min(refresh_ts) OVER trade AS is_lost_here
    FROM scheduled JOIN watermarks USING (refresh_ts)
    WINDOW trade AS (PARTITION BY trade_id)
)
SELECT refresh_ts, count(*) AS row_count, watermark_ms, count(*) FILTER (is_late) AS late_rows,
       max(watermark_ms - trade_time) FILTER (is_late) AS max_lateness_ms,
       count(DISTINCT trade_id) FILTER (is_lost_here) AS lost_trades
FROM judged
GROUP BY ALL
