WITH totals AS (
    SELECT symbol, arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, window_start) AS close_price,
           avg((high_price + low_price) / 2) AS mid_price, stddev_samp(close_price) AS close_stddev,
           stddev_samp(close_price) / avg(close_price) * 100 AS close_cv_pct,
           sum(volume) AS volume, sum(notional_usd) AS notional, sum(trade_count) AS trades,
           sum(buy_volume) AS buy_volume, sum(sell_volume) AS sell_volume, sum(block_trade_count) AS block_trades
    FROM bars
    GROUP BY symbol
),
intraday AS (
    SELECT *, notional / volume AS vwap, high_price - low_price AS range_usd, range_usd / low_price * 100 AS range_pct,
           (close_price - open_price) / open_price * 100 AS return_pct,
           (close_price - vwap) / vwap * 100 AS vwap_distance_pct,
           (buy_volume - sell_volume) / volume AS taker_imbalance, buy_volume / volume * 100 AS buy_pressure_pct,
           sell_volume / volume * 100 AS sell_pressure_pct, block_trades / trades * 100 AS block_share_pct,
           volume / trades AS avg_trade_size, trades / 15 AS trades_per_minute,
           volume * trades / 1e6 AS liquidity_score,
           abs(close_price - open_price) / nullif(range_usd, 0) AS price_efficiency, price_efficiency * 100 AS body_pct,
           (high_price - greatest(open_price, close_price)) / nullif(range_usd, 0) * 100 AS upper_wick_pct,
           (least(open_price, close_price) - low_price) / nullif(range_usd, 0) * 100 AS lower_wick_pct,
           ['Bearish', 'Doji', 'Bullish'][sign(close_price - open_price) + 2] AS candle_type
    FROM totals
),
series AS (
    SELECT view_name, symbol, avg(y) AS price, arg_min(y, turn) AS price_first, arg_max(y, turn) AS price_last,
           min(y) AS price_min, max(y) AS price_max, stddev_samp(y) AS price_stddev,
           price_last - price_first AS change_usd, change_usd / nullif(price_first, 0) * 100 AS change_pct,
           ['Baixa', 'Neutro', 'Alta'][sign(change_usd) + 2] AS direction,
           avg(y_lower) AS lower_bound, avg(y_upper) AS upper_bound, avg(y_upper - y_lower) AS band_width,
           avg((y_upper - y_lower) / nullif(y, 0) * 100) AS band_width_pct,
           count(*) AS points, epoch(max(ds) - min(ds)) / 3600 AS span_hours
    FROM (
        SELECT 'forecast' AS view_name, symbol, ds, (ds, true) AS turn, y_forecast AS y, y_lower, y_upper
        FROM current_run
        WHERE y_forecast > 0
        UNION ALL
        SELECT 'timeline', symbol, ts, (ts, data_kind = 'Previsão'), price, lower_bound, upper_bound FROM timeline
    )
    GROUP BY view_name, symbol
),
forecast_measures AS (
    SELECT symbol, price AS forecast, price_first AS forecast_first, price_last AS forecast_last,
           price_min AS forecast_min, price_max AS forecast_max, price_stddev AS forecast_stddev, change_usd,
           change_pct, direction AS trend, lower_bound, upper_bound, band_width, band_width_pct, points, span_hours,
           span_hours * 60 AS span_minutes, 100 - band_width_pct AS confidence_score,
           (upper_bound - price) / price * 100 AS upside_pct, (price - lower_bound) / price * 100 AS downside_pct,
           (upper_bound - price) / nullif(price - lower_bound, 0) AS risk_asymmetry
    FROM series
    WHERE view_name = 'forecast'
),
timeline_measures AS (
    SELECT * EXCLUDE (view_name), (price_max - price_min) / nullif(price_min, 0) * 100 AS range_pct,
           price_stddev / nullif(price, 0) * 100 AS price_cv_pct, change_usd / nullif(span_hours, 0) AS momentum,
           if(upper_bound IS NULL, 'Não', 'Sim') AS has_band
    FROM series
    WHERE view_name = 'timeline'
),
objects(view_name, symbol, measures) AS (
    SELECT 'intraday', symbol, to_json(intraday) FROM intraday
    UNION ALL
    SELECT 'forecast', symbol, to_json(forecast_measures) FROM forecast_measures
    UNION ALL
    SELECT 'timeline', symbol, to_json(timeline_measures) FROM timeline_measures
)
SELECT view_name, symbol, measure, try_cast(measures ->> measure AS DOUBLE) AS number_value,
       CASE WHEN number_value IS NULL THEN measures ->> measure END AS text_value
FROM objects, unnest(json_keys(measures)) AS names(measure)
WHERE measure != 'symbol'
