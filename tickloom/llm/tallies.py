"""Distributed count aggregation for keys whose cardinality is close to the number of words in the corpus.

Shuffling one row per key would move several times the size of the corpus. Instead, each task pre-aggregates its
counts and sends one compressed columnar block to each shard. Shards are key hash ranges, and pre-aggregation keeps
hot keys from causing skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from tickloom.llm.hash_arrays import group_by_shard, hash_rows, downcast_unsigned
from tickloom.llm.planes import BitPlaneCodec
from tickloom.llm.tasks import Batches, map_batches, find_run_starts
from tickloom.session import defaults_applied

# Delete shuffle files as soon as the job ends. Otherwise they stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each row is either a data block (`keys`, `counts`) or a shard's single metrics row (`figures` from earlier steps).
_SCHEMA = "shard int, keys array<array<binary>>, counts array<array<binary>>, figures array<bigint>"
_ENCODED_COLUMNS_TYPE = pa.list_(pa.list_(pa.binary()))
_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "keys": _ENCODED_COLUMNS_TYPE,
        "counts": _ENCODED_COLUMNS_TYPE,
        "figures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Tally:
    """Distinct keys and their counts, stored as unsigned integer columns sorted by key hash."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> "Tally":
        hashes = hash_rows(keys)
        indices, hashes = _sort_with_indices(hashes)
        run_starts = find_run_starts(hashes)
        run_ends = np.append(run_starts, len(hashes))[1:] - 1
        sums = [
            downcast_unsigned(
                _delta_encode(np.cumsum(column[indices], dtype=np.uint64)[run_ends])
            )
            for column in counts
        ]
        indices = indices[run_starts]
        return cls(hashes[run_starts], [column[indices] for column in keys], sums)


# Takes a shard id and its merged tally. Returns metrics to sum across shards and an optional tally for the next step.
ReduceStep = Callable[[int, Tally], tuple[Sequence[int], Tally | None]]


def run_tallies(
    rows: DataFrame,
    count: Callable[[Batches], Iterator[Tally]],
    steps: Sequence[ReduceStep],
    shards: int,
) -> list[int]:
    """Map `rows` to tallies with `count`, merge them by key and run `steps`, shuffling before each step.

    Returns the metrics of all steps in order. Every step runs on every shard; an empty shard receives a tally with
    no columns.
    """
    spark = rows.sparkSession
    initial_metrics_df = spark.range(shards).selectExpr(
        "int(id) AS shard", "CAST(array() AS array<bigint>) AS figures"
    )
    partial_counts_df = map_batches(
        rows, partial(_count_into_blocks, count, shards), _SCHEMA
    )
    blocks_df = partial_counts_df.unionByName(
        initial_metrics_df, allowMissingColumns=True
    )
    for step in steps:
        blocks_df = map_batches(
            blocks_df.repartitionById(shards, "shard"),
            partial(_run_reduce_step, step, shards),
            _SCHEMA,
        )
    with defaults_applied(spark, _SHUFFLE_CLEANUP_CONF):
        metrics_df = (
            blocks_df.select(posexplode("figures")).groupBy("pos").agg(F.sum("col"))
        )
        return [total for _, total in sorted(metrics_df.collect())]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the unsigned `values`, along with the sorted values.

    Packing each value's high bits with its index and sorting the result is several times faster than `argsort`. At
    most a few adjacent values remain out of order, which a merge sort then fixes in one pass.
    """
    index_bits = len(values).bit_length()
    packed = (
        values.astype(np.uint64)
        >> max(0, index_bits + 8 * values.itemsize - 64)
        << index_bits
    )
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    indices = (packed & (1 << index_bits) - 1).view(np.int64)
    values = values[indices]
    final_order = (
        np.argsort(values, kind="stable")
        if (values[1:] < values[:-1]).any()
        else slice(None)
    )
    return indices[final_order], values[final_order]


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=sorted_values.dtype.type(0))


def _count_into_blocks(
    count: Callable[[Batches], Iterator[Tally]], shards: int, batches: Batches
) -> Batches:
    for tally in count(batches):
        yield _encode_blocks(tally, shards)


def _encode_blocks(tally: Tally, shards: int) -> pa.RecordBatch:
    pack, blocks = BitPlaneCodec().pack, []
    for shard, row_indices in group_by_shard(tally.hashes, shards):
        # Sort by the first key column so that its deltas are small and compress well.
        order, first_column = _sort_with_indices(tally.keys[0][row_indices])
        row_indices = row_indices[order]
        keys = [
            pack(_delta_encode(first_column)),
            *(pack(column[row_indices]) for column in tally.keys[1:]),
        ]
        blocks.append(
            {
                "shard": shard,
                "keys": keys,
                "counts": [pack(column[row_indices]) for column in tally.counts],
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)


def _run_reduce_step(step: ReduceStep, shards: int, batches: Batches) -> Batches:
    metrics_row, tally = _read_shard(batches)
    metrics, next_tally = step(metrics_row["shard"], tally)
    metrics_row["figures"] += map(int, metrics)
    yield pa.RecordBatch.from_pylist([metrics_row], _ARROW_SCHEMA)
    if next_tally:
        yield _encode_blocks(next_tally, shards)


def _read_shard(batches: Batches) -> tuple[dict, Tally]:
    unpack, keys, counts, metrics_row = BitPlaneCodec().unpack, [], [], None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["figures"] is not None:
            metrics_row = row
            continue
        deltas, *other_columns = map(unpack, row["keys"])
        keys.append(
            [downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
        )
        counts.append([unpack(column) for column in row["counts"]])
    if not keys:
        return metrics_row, Tally(np.empty(0, dtype=np.uint64), [], [])
    keys, counts = (
        [np.concatenate(column) for column in zip(*blocks)] for blocks in (keys, counts)
    )
    return metrics_row, Tally.of(keys, counts)
