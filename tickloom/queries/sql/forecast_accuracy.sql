SELECT symbol,
       CASE WHEN ds <= issued_at + INTERVAL 1 HOUR THEN '0-1h'
            WHEN ds <= issued_at + INTERVAL 4 HOUR THEN '1-4h'
            WHEN ds <= issued_at + INTERVAL 12 HOUR THEN '4-12h' ELSE '12-24h' END AS horizon_bucket,
       count(*) AS points, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss) / actual * 100) AS mape_pct, avg(covered) * 100 AS coverage_pct
FROM scored_forecasts
GROUP BY ALL
