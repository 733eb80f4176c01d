SELECT symbol, bucket_ts, abs(close_price - open_price) / span * 100 AS body_pct,
       (high_price - greatest(open_price, close_price)) / span * 100 AS upper_wick_pct,
       (least(open_price, close_price) - low_price) / span * 100 AS lower_wick_pct,
       abs(close_price - open_price) / span AS price_efficiency,
       CASE WHEN close_price > open_price THEN 'Bullish'
            WHEN close_price < open_price THEN 'Bearish' ELSE 'Doji' END AS candle_type
FROM (SELECT *, nullif(high_price - low_price, 0) AS span FROM quarter_hours)
