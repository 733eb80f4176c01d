SELECT connection_id, min(received_at) AS first_ms, max(received_at) AS last_ms, count(*) AS frames,
       count(*) FILTER (is_trade) AS trade_frames,
       count(*) FILTER (is_object AND NOT is_trade) AS other_frames,
       count(*) FILTER (NOT is_object) AS bad_frames,
       coalesce(sum(json_array_length(body, '$.data')) FILTER (is_trade), 0)::BIGINT AS trade_items,
       max(silence) AS longest_silence_ms
FROM (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY connection_id ORDER BY received_at) AS silence
    FROM messages
)
GROUP BY connection_id
