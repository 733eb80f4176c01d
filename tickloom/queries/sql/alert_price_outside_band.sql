SELECT q.symbol, bucket_ts, close_price, issued_at, y_lower, y_upper,
       if(close_price > y_upper, 'above', 'below') AS breach
FROM quarter_hours q JOIN forecasts f ON f.symbol = q.symbol AND ds = bucket_ts
WHERE issued_at < ds AND y_forecast > 0 AND y_lower IS NOT NULL AND y_upper IS NOT NULL
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY q.symbol, bucket_ts)
    AND (close_price > y_upper OR close_price < y_lower)
