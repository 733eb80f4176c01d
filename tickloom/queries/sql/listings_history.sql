WITH counted AS (
    SELECT symbol, make_timestamp(epoch_us(event_timestamp)) AS ts, op = 'DELETE' AS is_delete,
           price, status, remark
    FROM listing_changes
    QUALIFY row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY change_id DESC) = 1
),
marked AS (
    SELECT *, lead(ts) OVER in_order AS next_ts,
           lag(is_delete, 1, true) OVER in_order OR price IS DISTINCT FROM lag(price) OVER in_order
               OR status IS DISTINCT FROM lag(status) OVER in_order AS starts
    FROM counted
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY ts) AS version_no
    FROM marked
    WHERE NOT is_delete
)
SELECT symbol, min(ts) AS start_at, last(next_ts ORDER BY ts) AS end_at, price, status,
       last(remark ORDER BY ts) AS remark
FROM numbered
GROUP BY symbol, version_no, price, status
