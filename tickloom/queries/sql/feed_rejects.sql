SELECT frame_id, item_index, reason, received_at, payload FROM feed_items WHERE reason IS NOT NULL
UNION ALL
SELECT frame_id, -1, if(is_object, 'bad_data', 'bad_json'), received_at, payload
FROM messages
WHERE NOT is_object OR (is_trade AND data_type NOT IN ('ARRAY', 'NULL'))
