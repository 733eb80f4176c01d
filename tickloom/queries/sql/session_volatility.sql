SELECT symbol, market_session, avg(range_pct) AS avg_range_pct, max(range_pct) AS max_range_pct,
       min(range_pct) AS min_range_pct, sum(notional) AS notional
FROM traded_hours
WHERE bucket_ts >= '2024-01-01'
GROUP BY ALL
ORDER BY symbol, avg_range_pct DESC, market_session
