-- The layers that the statements share. All timestamps are UTC, without a zone.
WITH deliveries AS (
    SELECT *, upper(taker_side) AS side, price * quantity AS value,
           epoch_ms(trade_time) AS ts, epoch_ms(ingested_at) AS ingested_ts,
           coalesce(trade_id IS NOT NULL AND price > 0 AND quantity > 0 AND side IN ('BUY', 'SELL'), false)
               AS is_valid
    FROM bronze_trades
),
ranked_deliveries AS (
    SELECT *, row_number() OVER (
               PARTITION BY trade_id
               ORDER BY trade_time DESC, ingested_at DESC, cross_sequence DESC, price DESC NULLS LAST,
                        quantity DESC NULLS LAST, taker_side DESC NULLS LAST, symbol DESC, is_block_trade DESC
           ) AS version_rank
    FROM deliveries
),
clean_trades AS (
    SELECT *, (trade_time, cross_sequence, trade_id) AS turn,
           if(side = 'BUY', quantity, 0) AS bought, if(side = 'SELL', quantity, 0) AS sold
    FROM ranked_deliveries
    WHERE version_rank = 1 AND is_valid
),
trades_before_last_load AS (
    SELECT * FROM ranked_deliveries
    WHERE ingested_ts < '2024-01-31'
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY trade_id) AND is_valid
),
bars AS (
    SELECT date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
           arg_min(price, turn) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, turn) AS close_price, sum(value) / sum(quantity) AS vwap,
           sum(quantity) AS volume, sum(value) AS notional_usd, count(*) AS trade_count,
           sum(bought) AS buy_volume, sum(sold) AS sell_volume,
           (sum(bought) - sum(sold)) / sum(quantity) AS taker_imbalance,
           count(*) FILTER (is_block_trade) AS block_trade_count
    FROM clean_trades
    GROUP BY window_start, symbol
),
quarter_hours AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_ts,
           arg_min(price, turn) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, turn) AS close_price, sum(quantity) AS volume, sum(value) AS notional,
           sum(bought) AS buy_volume, sum(sold) AS sell_volume,
           count(*) AS trades, count(*) FILTER (is_block_trade) AS block_trades
    FROM clean_trades
    GROUP BY ALL
),
traded_hours AS (
    SELECT symbol, date_trunc('hour', ts) AS bucket_ts,
           ['Asia', 'Europa', 'Americas'][hour(ts) // 8 + 1] AS market_session,
           arg_min(price, turn) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, turn) AS close_price, (max(price) - min(price)) / min(price) * 100 AS range_pct,
           sum(quantity) AS volume, sum(value) AS notional,
           sum(bought) AS buy_volume, sum(sold) AS sell_volume,
           count(*) AS trades, count(*) FILTER (is_block_trade) AS block_trades
    FROM clean_trades
    GROUP BY ALL
),
training AS (
    SELECT window_start AS ds, symbol, close_price AS y FROM bars WHERE window_start >= '2024-01-17 13:47:00'
),
forecasts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ds)) AS ds, make_timestamp(epoch_us(issued_at)) AS issued_at)
    FROM hosted_forecasts
),
current_run AS (
    SELECT *, date_sub('minute', ds, max(ds) OVER ()) AS minutes_to_end
    FROM forecasts
    WHERE issued_at = (SELECT max(issued_at) FROM forecasts)
),
timeline AS (
    SELECT symbol, window_start AS ts, 'Histórico' AS data_kind, close_price AS price,
           NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
    FROM bars
    WHERE window_start >= '2024-01-24 13:47:00'
    UNION ALL
    SELECT symbol, ds, 'Previsão', y_forecast, y_lower, y_upper FROM current_run WHERE y_forecast IS NOT NULL
),
scored_forecasts AS (
    SELECT f.*, close_price AS actual, y_forecast - close_price AS miss,
           CASE WHEN y_lower IS NOT NULL AND y_upper IS NOT NULL
                THEN (close_price BETWEEN y_lower AND y_upper)::INT END AS covered
    FROM forecasts f JOIN quarter_hours q ON f.symbol = q.symbol AND ds = bucket_ts
    WHERE y_forecast > 0 AND ds > issued_at
),
venue_trades AS (
    SELECT *, epoch_ms(trade_time) AS ts
    FROM second_venue_trades
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id
        ORDER BY trade_time DESC, ingested_at DESC, price DESC, quantity DESC, is_buyer_maker DESC NULLS LAST
    ) = 1 AND price > 0 AND quantity > 0 AND is_buyer_maker IS NOT NULL
),
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body,
           coalesce(json_type(body) = 'OBJECT', false) AS is_object,
           coalesce(starts_with(body ->> '$.topic', 'publicTrade.'), false) AS is_trade,
           json_type(body, '$.data') AS data_type
    FROM feed_frames
),
feed_items AS (
    SELECT frame_id, item_index::INT AS item_index, received_at, payload, body ->> '$.topic' AS topic,
           item ->> '$.i' AS trade_id, item ->> '$.s' AS symbol,
           try_cast(item ->> '$.p' AS DOUBLE) AS price, try_cast(item ->> '$.v' AS DOUBLE) AS quantity,
           item ->> '$.S' AS taker_side,
           try_cast(regexp_extract(item ->> '$.T', '^[+-]?\d+$') AS BIGINT) AS trade_time,
           try_cast(regexp_extract(item ->> '$.seq', '^[+-]?\d+$') AS BIGINT) AS cross_sequence,
           coalesce((item -> '$.BT')::VARCHAR = 'true', false) AS is_block_trade,
           CASE WHEN symbol IS NULL OR NOT list_has_all(json_keys(item), ['i', 'p', 'v', 'S', 'T', 'seq'])
                THEN 'missing_key'
                WHEN (isfinite(price) AND isfinite(quantity)) IS NOT TRUE
                     OR trade_time IS NULL OR cross_sequence IS NULL
                THEN 'bad_number' END AS reason
    FROM (
        SELECT *, unnest(body -> '$.data[*]') AS item,
               unnest(range(json_array_length(body, '$.data')::BIGINT)) AS item_index
        FROM messages
        WHERE is_trade AND data_type = 'ARRAY'
    )
)
