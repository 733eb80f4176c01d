"""Schemas of the external input tables. Timestamps stored as `bigint` are epoch milliseconds."""

from tickloom.sources.table import Table

# One row per raw message from the exchange feed.
FEED_FRAMES = Table(
    "feed_frames",
    {
        "frame_id": "bigint",
        "connection_id": "bigint",
        "received_at": "bigint",
        "payload": "string",
    },
)

# One row per trade delivery, including duplicates, amendments and invalid rows.
BRONZE_TRADES = Table(
    "bronze_trades",
    {
        "trade_id": "string",
        "symbol": "string",
        "price": "double",
        "quantity": "double",
        "taker_side": "string",
        "trade_time": "bigint",
        "cross_sequence": "bigint",
        "is_block_trade": "boolean",
        "ingested_at": "bigint",
    },
    folder_types={"topic": "string", "load_no": "bigint"},
)

# One row per run, symbol and forecast time, from an external forecasting service.
HOSTED_FORECASTS = Table(
    "hosted_forecasts",
    {
        "ds": "timestamp",
        "symbol": "string",
        "y_forecast": "double",
        "y_lower": "double",
        "y_upper": "double",
        "issued_at": "timestamp",
    },
)

# One row per trade delivery from a second exchange, whose trade IDs are scoped to a symbol.
SECOND_VENUE_TRADES = Table(
    "second_venue_trades",
    {
        "trade_id": "bigint",
        "symbol": "string",
        "price": "decimal(18,8)",
        "quantity": "decimal(18,8)",
        "buyer_order_id": "bigint",
        "seller_order_id": "bigint",
        "trade_time": "bigint",
        "is_buyer_maker": "boolean",
        "ingested_at": "bigint",
    },
)

# CDC events (inserts, updates and deletes) for trading pair listings. They may arrive out of order.
LISTING_CHANGES = Table(
    "listing_changes",
    {
        "change_id": "bigint",
        "symbol": "string",
        "op": "string",
        "event_timestamp": "timestamp",
        "price": "double",
        "status": "string",
        "remark": "string",
        "ingested_at": "bigint",
    },
)

# Dashboard lookback windows: label, length in minutes and display order.
LOOKBACKS = Table("lookbacks", {"janela": "string", "minutos": "int", "ordem": "int"})
