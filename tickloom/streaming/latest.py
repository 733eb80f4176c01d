"""Upserts for tables that hold the latest row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.sources.sinks import Layout, MergeSink, BatchOrigin
from tickloom.sources.table import cached

SYMBOL_LAYOUT = Layout.by_hash("symbol", shards=8)


def upsert_latest(
    sink: MergeSink,
    pick: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    origin: BatchOrigin,
) -> None:
    """Upsert `batch` into `sink`, using `pick` to deduplicate to one row per key.

    Reapplying `pick` to rows already seen has no effect, so arrival order and duplicates do not affect the result.
    """
    if sink.has_applied(origin):
        return
    with sink.load(origin) as load, cached(pick(batch)) as incoming_df:
        if sink.exists():
            shards = sink.partitions_of(incoming_df)
            load.replace_partitions(
                pick(sink.read(folders=shards).unionByName(incoming_df)), shards
            )
        else:
            load.replace_all(incoming_df)
