SELECT symbol, market_session, avg((close_price - open_price) / open_price * 100) AS avg_return_pct,
       sum(notional) AS notional, count(*) AS periods
FROM traded_hours
WHERE bucket_ts >= '2024-01-01'
GROUP BY ALL
