"""Write block trades as keyed JSON messages to an outbox table, which a relay publishes to a message bus."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tickloom.operators.trades import get_valid_deliveries
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.sinks import AppendSink, Layout, MergeSink, BatchOrigin
from tickloom.sources.table import Table, cached
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_path,
    run_batches,
)

OUTBOX = Table(
    "block_trade_outbox",
    {
        "message_key": "string",
        "trade_id": "string",
        "trade_time": "bigint",
        "message_value": "string",
    },
)
_MESSAGE_TABLE = Table(
    "block_trades_sent",
    {
        "trade_id": "string",
        "symbol": "string",
        "price": "double",
        "quantity": "double",
        "side": "string",
        "trade_time": "bigint",
    },
)
# Deduplicate on field values rather than the JSON text, since the formatting of doubles can vary by Java version.
SENT_TRADES = _MESSAGE_TABLE.with_columns(trade_ts="timestamp")


def send_block_trades(
    spark: SparkSession, bronze_path: str, target: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append a message for each valid, unsent block trade and return the full outbox.

    Redeliveries are dropped however late they arrive, while amendments produce a new message. Sent trades are
    tracked in a table partitioned by trade date, which avoids unbounded streaming state.
    """
    outbox = AppendSink(spark, OUTBOX, OUTBOX.path_in(target))
    sent = MergeSink(
        spark, SENT_TRADES, target, Layout.by_date("trade_date", "trade_ts", "trade_id")
    )
    trades_df = get_valid_deliveries(
        BRONZE_TRADES.read_stream(spark, bronze_path, pace.batch_files)
    )
    block_trades_df = trades_df.filter("is_block_trade").withColumnRenamed(
        "trade_time_ms", "trade_time"
    )
    run_batches(
        block_trades_df.select(SENT_TRADES.columns),
        partial(_append_unsent_trades, outbox, sent),
        get_checkpoint_path(target, OUTBOX.name),
        pace,
    )
    return outbox.read().drop("load_no")


def _append_unsent_trades(
    outbox: AppendSink, sent: MergeSink, batch: DataFrame, origin: BatchOrigin
) -> None:
    if sent.has_applied(origin):
        return
    with sent.load(origin) as load, cached(batch.distinct()) as block_trades_df:
        # Duplicates share a trade time, so only the batch's date partitions need to be checked.
        unsent_df = block_trades_df.join(
            sent.read(folders=sent.partitions_of(block_trades_df)),
            SENT_TRADES.columns,
            "left_anti",
        )
        load.add(unsent_df)
        messages_df = unsent_df.withColumns(
            {
                "message_key": col("symbol"),
                "message_value": to_json(struct(*_MESSAGE_TABLE.columns)),
            }
        )
        load.log(
            outbox, messages_df.hint("rebalance").sortWithinPartitions("trade_time")
        )
