import json
import shutil
from pathlib import Path

import pytest
from tests.compare import select, to_tuples
from tests.failures import crash_before_commit
from tests.rows import time_at, make_bronze_row, append_rows
from tickloom.sources.inputs import BRONZE_TRADES, LISTING_CHANGES
from tickloom.streaming.heartbeat import update_heartbeats
from tickloom.streaming.runner import get_checkpoint_path


def run_incrementally_with_crash(spark, folder, query, table, rows):
    """Append `rows` in three batches and run the streaming query after each, crashing and replaying the second."""
    for batch_index in range(3):
        append_rows(folder, table, rows[batch_index::3])
        if batch_index == 1:
            with crash_before_commit():
                query(spark, folder, target=f"{folder}/target")
        result = query(spark, folder, target=f"{folder}/target")
    return result


def count_state_rows(spark, folder, table, operator_id=0):
    reader = spark.read.format("statestore").option("operatorId", operator_id)
    return reader.load(get_checkpoint_path(folder, table.name)).count()


def assert_each_block_trade_is_sent_once(messages_df, data_dir):
    expected = select(
        data_dir,
        """SELECT DISTINCT trade_id, symbol, price, quantity, side, trade_time
           FROM deliveries WHERE is_valid AND is_block_trade""",
    )
    sent = [
        (*envelope, json.loads(value)) for *envelope, value in to_tuples(messages_df)
    ]
    assert len(sent) == len(expected) > 0
    assert all(
        (trade["symbol"], trade["trade_id"], trade["trade_time"], trade) in sent
        for trade in expected
    )


def list_parquet_files(target, *tables):
    return [
        file
        for table in tables
        for file in Path(target, f"{table}.parquet").rglob("*.parquet")
    ]


@pytest.mark.parametrize("job", [update_heartbeats])
def test_checkpoint_dependent_job_fails_when_checkpoint_is_deleted(spark, folder, job):
    bronze_path = append_rows(folder, BRONZE_TRADES, [make_bronze_row("a", 0)])
    job(spark, bronze_path, folder)
    shutil.rmtree(f"{folder}/_checkpoints")
    with pytest.raises(Exception, match="not written with this checkpoint"):
        job(spark, bronze_path, folder)
