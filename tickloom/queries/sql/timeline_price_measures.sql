WITH rolled AS (
    SELECT grain_minutes, symbol, time_bucket(to_minutes(grain_minutes), ts) AS bucket_ts,
           avg(price) AS price, arg_min(price, (ts, data_kind)) AS price_first,
           arg_max(price, (ts, data_kind)) AS price_last, min(price) AS price_min, max(price) AS price_max,
           stddev_samp(price) AS price_stddev, count(*) AS points,
           epoch(max(ts) - min(ts)) / 3600 AS span_hours
    FROM (SELECT *, unnest([30, 60, 240]) AS grain_minutes FROM timeline)
    GROUP BY ALL
)
SELECT * EXCLUDE (price_stddev, points, span_hours), price_last - price_first AS change_usd,
       change_usd / nullif(price_first, 0) * 100 AS change_pct,
       (price_max - price_min) / nullif(price_min, 0) * 100 AS range_pct,
       price_stddev, price_stddev / nullif(price, 0) * 100 AS price_cv_pct,
       CASE WHEN change_usd > 0 THEN 'Alta' WHEN change_usd < 0 THEN 'Baixa' ELSE 'Neutro' END AS direction,
       change_usd / nullif(span_hours, 0) AS momentum, points, span_hours
FROM rolled
