SELECT symbol, ts AS stale_from, coalesce(next_ts, '2024-01-31 13:47:00') AS stale_until,
       epoch_ms(stale_until) - epoch_ms(ts) AS gap_ms, next_ts IS NULL AS ongoing
FROM (
    SELECT symbol, ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts
    FROM clean_trades
    WHERE ts <= '2024-01-31 13:47:00'
)
WHERE gap_ms > 300000
