"""Run streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.session import defaults_applied, get_local_mode_options
from tickloom.sources import files
from tickloom.sources.sinks import BatchOrigin, CheckpointMismatchError
from tickloom.sources.table import PARQUET_OPTIONS

# Store state on disk with RocksDB so a large backlog doesn't have to fit in executor heap memory.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    If `every` is set (e.g. "10 seconds"), the query polls at that interval until stopped. Otherwise, it
    processes the data available at startup and terminates. `batch_files` limits the files per micro-batch;
    by default, a backlog is processed in a single micro-batch, which is cheapest for merge jobs.
    """

    every: str | None = None
    batch_files: int | None = None


AVAILABLE_NOW = Pace()


def get_checkpoint_path(target_dir: str, job_name: str) -> str:
    """Return the checkpoint location for a job that writes to `target_dir`."""
    return files.join(target_dir, "_checkpoints", job_name)


def has_committed_batch(spark: SparkSession, checkpoint_path: str) -> bool:
    return bool(files.list_dir(spark, files.join(checkpoint_path, "commits")))


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchOrigin], None],
    checkpoint_path: str,
    trigger_settings: Pace,
) -> None:
    """Call `process_batch` with each micro-batch and its origin. The last batch may be replayed after a failure."""
    spark = stream_df.sparkSession

    def process_with_origin(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df,
            BatchOrigin(
                files.read_json(spark, files.join(checkpoint_path, "metadata"))["id"],
                batch_id,
            ),
        )

    _run_streaming_query(
        spark,
        stream_df.writeStream.foreachBatch(process_with_origin),
        checkpoint_path,
        trigger_settings,
    )


def append_to_parquet(
    stream_df: DataFrame, path: str, checkpoint_path: str, trigger_settings: Pace
) -> None:
    """Append the stream to the Parquet table at `path` with exactly-once semantics."""
    spark = stream_df.sparkSession
    # Spark's file sink deduplicates by batch ID alone, so it would skip the first batches of a new checkpoint.
    sink_metadata_files = files.list_dir(spark, files.join(path, "_spark_metadata"))
    offset_files = files.list_dir(spark, files.join(checkpoint_path, "offsets"))
    if (sink_metadata_files and not offset_files) or (
        not sink_metadata_files and has_committed_batch(spark, checkpoint_path)
    ):
        raise CheckpointMismatchError(
            f"{path} was not written with this checkpoint; restore it or use a new target"
        )
    _run_streaming_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        checkpoint_path,
        trigger_settings,
    )


def _run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_settings: Pace,
) -> None:
    trigger = (
        {"processingTime": trigger_settings.every}
        if trigger_settings.every
        else {"availableNow": True}
    )
    # The query copies the session configuration at startup.
    with defaults_applied(
        spark,
        {**_STATE_STORE_OPTIONS, **PARQUET_OPTIONS, **get_local_mode_options(spark)},
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
