WITH moves AS (
    SELECT *, y - lag(y) OVER in_order AS dy, epoch(ds - lag(ds) OVER in_order) / 60 AS dx
    FROM training
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ds)
),
drifting AS (
    SELECT *, sum(dy) OVER (PARTITION BY symbol) / sum(dx) OVER (PARTITION BY symbol) AS drift FROM moves
),
fits AS (
    SELECT symbol, drift, max(ds) AS last_ds, arg_max(y, ds) AS last_y, sum(dx) AS duration,
           sqrt(sum((dy - drift * dx) ** 2 / dx) / (count(*) - 2)) AS deviation
    FROM drifting
    GROUP BY symbol, drift
    HAVING count(*) >= 3
),
steps AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, last_ds) + INTERVAL 15 MINUTE,
                           TIMESTAMP '2024-02-01 13:47:00', INTERVAL 15 MINUTE)) AS ds
    FROM fits
),
predicted AS (
    SELECT *, epoch(ds - last_ds) / 60 AS ahead, last_y + drift * ahead AS y_forecast,
           1.959963984540054 * deviation * sqrt(ahead + ahead * ahead / duration) AS margin
    FROM steps
)
SELECT ds, symbol, y_forecast, y_forecast - margin AS y_lower, y_forecast + margin AS y_upper FROM predicted
