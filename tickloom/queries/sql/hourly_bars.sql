SELECT bucket_ts AS window_start, bucket_ts + INTERVAL 1 HOUR AS window_end, symbol,
       open_price, high_price, low_price, close_price, notional / volume AS vwap, volume,
       notional AS notional_usd, trades AS trade_count, buy_volume, sell_volume,
       (buy_volume - sell_volume) / volume AS taker_imbalance, block_trades AS block_trade_count
FROM traded_hours
