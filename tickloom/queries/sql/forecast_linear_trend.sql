WITH points AS (SELECT *, epoch(ds - min(ds) OVER (PARTITION BY symbol)) / 60 AS x FROM training),
fits AS (
    SELECT symbol, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds, avg(x) AS mean_x, avg(y) AS mean_y,
           regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
    FROM points
    GROUP BY symbol
    HAVING n >= 3
),
steps AS (
    SELECT *, unnest(range(last_ds + INTERVAL 1 MINUTE, TIMESTAMP '2024-01-31 15:47:00', INTERVAL 1 MINUTE)) AS ds
    FROM fits
),
predicted AS (
    SELECT *, epoch(ds - first_ds) / 60 - mean_x AS dx, mean_y + sxy / sxx * dx AS y_forecast,
           1.959963984540054 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2))
               * sqrt(1 + 1 / n + dx * dx / sxx) AS margin
    FROM steps
)
SELECT ds, symbol, y_forecast, y_forecast - margin AS y_lower, y_forecast + margin AS y_upper FROM predicted
