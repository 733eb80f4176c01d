"""Each heartbeat task sorts its input, so it must read small splits and few columns to limit memory use."""

from tests.rows import make_bronze_row, append_rows
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.streaming import heartbeat

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_backlog_is_read_in_small_splits_with_pruned_columns(
    spark, folder, monkeypatch
):
    batches = []

    def record_batch(sink, totals, batch, origin):
        batches.append(
            (
                batch.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY),
                sorted(batch.columns),
            )
        )

    monkeypatch.setattr(heartbeat, "_merge", record_batch)
    heartbeat.update_heartbeats(
        spark, append_rows(folder, BRONZE_TRADES, [make_bronze_row("a", 0)]), folder
    )
    assert batches == [
        ("16m", ["cross_sequence", "ingested_at", "symbol", "trade_id", "trade_time"])
    ]
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
