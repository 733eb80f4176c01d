SELECT symbol, janela, ordem, arg_min(price, turn) AS open_price, arg_max(price, turn) AS current_price,
       (current_price - open_price) / open_price * 100 AS change_pct, sum(quantity) AS volume,
       CASE WHEN current_price > open_price * 1.001 THEN 'Alta'
            WHEN current_price < open_price * 0.999 THEN 'Queda' ELSE 'Estavel' END AS outcome
FROM clean_trades JOIN lookbacks
    ON time_bucket(INTERVAL 5 MINUTE, ts) >= TIMESTAMP '2024-01-31 13:47:00' - to_minutes(least(minutos, 1440))
GROUP BY symbol, janela, ordem
ORDER BY symbol, ordem, janela
