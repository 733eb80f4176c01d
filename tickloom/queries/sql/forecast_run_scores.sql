SELECT issued_at, count(*) AS points, avg(abs(miss) / actual * 100) AS mape_pct,
       avg(covered) * 100 AS coverage_pct
FROM scored_forecasts
GROUP BY issued_at
ORDER BY issued_at
