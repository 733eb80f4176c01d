"""Helpers for processing Arrow batches in size-bounded slices on Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import tickloom
from tickloom.session import is_local_mode

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def make_package_importable(spark: SparkSession) -> None:
    """Add this package to the workers' `PYTHONPATH` in local mode. On a cluster, it is shipped with `--py-files`."""
    if is_local_mode(spark):
        worker_env = spark.sparkContext.environment
        root = Path(tickloom.__file__).resolve().parents[1]
        paths = [str(root), *worker_env.get("PYTHONPATH", "").split(os.pathsep)]
        worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making sure the workers can import this package."""
    make_package_importable(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about `target_bytes` over non-null `texts`, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes)


def split_batches_by_text_size(batches: Batches, target_bytes: int) -> Batches:
    """Split `batches` so that the `text` column of each holds about `target_bytes`."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], target_bytes):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
