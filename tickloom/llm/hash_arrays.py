"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map.

Hashes are uniformly distributed, so the high 32 bits select the shard and, within it, a bucket of about four
entries. Only the low 32 bits need to be stored to distinguish those entries, giving a false positive rate of about
one in a billion. A lookup touches three or four pages regardless of the map's size.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tickloom.llm import storage
from tickloom.llm.tasks import sizes_to_offsets, find_run_starts

_ENTRIES_PER_BUCKET = 4
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more unsigned value, using the SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(1)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += hashes
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    return functools.reduce(extend_hash, columns, np.uint64(0))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def group_by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard id, indices into `hashes`) for each shard that has at least one of the hashes."""
    shard_ids = downcast_unsigned((hashes >> _HALF) * np.uint64(shards) >> _HALF)
    order = np.argsort(shard_ids, kind="stable")
    for start, stop in itertools.pairwise(
        [*find_run_starts(shard_ids[order]), len(order)]
    ):
        yield int(shard_ids[order[start]]), order[start:stop]


def _assign_buckets(hashes: np.ndarray, shards: int, num_buckets: int) -> np.ndarray:
    within_shard = (hashes >> _HALF) * np.uint64(shards) & _LOW_HALF
    return (within_shard * np.uint64(num_buckets) >> _HALF).view(np.int64)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:07d}.arrow"


def write_shard(
    folder: str,
    shard: int,
    shards: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    whole_keys: bool = False,
) -> None:
    """Write one shard's ascending, unique `hashes` and their values. `whole_keys` stores all 64 bits of each hash.

    Value rows are dictionary-encoded because most entries share their row with many others.
    """
    num_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
    row_hashes = hash_rows(columns)
    unique_row_hashes = np.sort(np.unique_values(row_hashes))
    codes = downcast_unsigned(np.searchsorted(unique_row_hashes, row_hashes))
    unique_row_indices = np.empty(len(unique_row_hashes), dtype=np.int64)
    unique_row_indices[codes] = np.arange(len(codes))
    arrays = {
        "directory": downcast_unsigned(
            sizes_to_offsets(
                np.bincount(
                    _assign_buckets(hashes, shards, num_buckets), minlength=num_buckets
                )
            )
        ),
        "keys": hashes if whole_keys else hashes.astype(np.uint32),
        "codes": codes,
        "rows": downcast_unsigned(
            np.column_stack([column[unique_row_indices] for column in columns]).ravel()
        ),
    }
    # Write a single-row Arrow file whose list columns support zero-copy reads.
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with storage.new_file(_shard_path(folder, shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class ShardedHashMap:
    """A hash map backed by shard files in a local folder, each memory-mapped on first access.

    Workers on the same machine share the mapped pages, and the OS keeps only those in use resident.
    """

    def __init__(self, folder: str, shards: int, width: int) -> None:
        self._folder = folder
        self._shards = shards
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of `width` values for each hash, or a row of zeros if the hash is missing."""
        result = np.zeros((len(hashes), self._width), dtype=np.int64)
        for shard, query_indices in group_by_shard(hashes, self._shards):
            bucket_offsets, keys, codes, rows = self._arrays(shard)
            query_hashes = hashes[query_indices]
            bucket_ids = _assign_buckets(
                query_hashes, self._shards, len(bucket_offsets) - 1
            )
            entries = _probe(
                keys,
                query_hashes.astype(keys.dtype),
                bucket_offsets[bucket_ids].astype(np.int64),
                bucket_offsets[bucket_ids + 1],
            )
            result[query_indices[entries >= 0]] = rows.reshape(-1, self._width).take(
                codes[entries[entries >= 0]], axis=0
            )
        return result

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            with pa.memory_map(_shard_path(self._folder, shard)) as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]


@dataclass(frozen=True)
class ModelArrayStore:
    """Stores one model's hash maps in `folder`. Names are prefixed with `tag` because Spark caches files by name."""

    folder: str
    tag: str
    shards: int

    def write(
        self,
        map_name: str,
        shard: int,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
        whole_keys: bool = False,
    ) -> None:
        write_shard(
            f"{self.folder}/{self.tag}-{map_name}",
            shard,
            self.shards,
            hashes,
            columns,
            whole_keys,
        )

    def opener(
        self, spark: SparkSession, map_name: str, width: int, copy: bool = False
    ) -> Callable[[], ShardedHashMap]:
        """Return a function that opens a fully written map on a worker.

        A map in a mounted folder is memory-mapped in place. For any other storage, or if `copy` is set, Spark first
        copies it to each executor.
        """
        name = f"{self.tag}-{map_name}"
        shards = self.shards
        local_path = None if copy else storage.get_local_path(f"{self.folder}/{name}")
        if not local_path:
            spark.sparkContext.addFile(f"{self.folder}/{name}", recursive=True)
        return lambda: ShardedHashMap(local_path or SparkFiles.get(name), shards, width)


def _probe(
    keys: np.ndarray, query_keys: np.ndarray, positions: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Scan [position, stop) for each query key and return its index, or -1 if missing. Modifies `positions`."""
    pending = np.flatnonzero(positions < stops)
    while len(pending):
        pending = pending[keys[positions[pending]] != query_keys[pending]]
        positions[pending] += 1
        pending = pending[positions[pending] < stops[pending]]
    return np.where(positions < stops, positions, -1)
