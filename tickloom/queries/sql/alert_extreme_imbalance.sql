SELECT symbol, bucket_ts, (buy_volume - sell_volume) / volume AS taker_imbalance,
       if(buy_volume > sell_volume, 'BUY', 'SELL') AS side, volume, trades
FROM quarter_hours
WHERE abs(taker_imbalance) > 0.5
