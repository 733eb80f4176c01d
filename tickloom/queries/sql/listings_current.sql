SELECT symbol, price, status, remark, make_timestamp(epoch_us(event_timestamp)) AS updated_at
FROM listing_changes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC, change_id DESC) = 1
    AND op <> 'DELETE'
