WITH rolled AS (
    SELECT grain_minutes, symbol, time_bucket(to_minutes(grain_minutes), window_start) AS bucket_ts,
           arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, window_start) AS close_price,
           avg((high_price + low_price) / 2) AS mid_price, sum(notional_usd) / sum(volume) AS vwap
    FROM (SELECT *, unnest([5, 10, 15, 20, 30, 60, 240]) AS grain_minutes FROM bars)
    GROUP BY ALL
)
SELECT *, high_price - low_price AS range_usd, range_usd / low_price * 100 AS range_pct,
       (close_price - open_price) / open_price * 100 AS return_pct,
       (close_price - vwap) / vwap * 100 AS vwap_distance_pct
FROM rolled
