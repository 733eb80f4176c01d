WITH traded_days AS (
    SELECT symbol, ts::DATE AS trade_date, dayofweek(ts)::INT + 1 AS weekday_no, sum(value) AS notional,
           (arg_max(price, turn) - arg_min(price, turn)) / arg_min(price, turn) * 100 AS return_pct
    FROM clean_trades
    WHERE ts >= '2023-11-02'
    GROUP BY ALL
)
SELECT symbol, weekday_no,
       ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][weekday_no] AS weekday_name,
       avg(return_pct) AS avg_return_pct, sum(notional) AS notional
FROM traded_days
GROUP BY ALL
ORDER BY symbol, weekday_no
