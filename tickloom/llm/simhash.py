"""Near-duplicate detection with SimHash: documents match when their fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the search, then assigned to cells (buckets of bounded size) such that every
matching pair shares a cell. Each cell is searched with a Gray-order index. No match is missed, and each cell emits
at most one edge per fingerprint.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    size,
)
from xxhash import xxh64_intdigest

from tickloom.llm.columns import make_temp_column_name, sanitize_text
from tickloom.llm.components import connected_components
from tickloom.llm.gray_index import GrayIndex
from tickloom.llm.tasks import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    slice_by_size,
)
from tickloom.operators.salting import compute_salt_counts, salted_join
from tickloom.sources.table import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 8192

_SEED = 42
_BATCH_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 15
_CODES_PER_INDEX = 1 << 14


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, the bigint `fingerprint` of its `text`, and its `component_id`.

    `component_id` is the smallest id in the row's connected component. Null, empty or blank text has fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies a `component_id`. Other columns are ignored, and empty input yields empty output.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    fingerprints = map_batches(
        texts,
        functools.partial(_compute_batch_fingerprints, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )
    return group_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance, cell_size
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Add `component_id` to materialized (`doc_id`, `fingerprint`) rows. `cell_size` affects only performance."""
    if cell_size < 2**max_distance:
        raise ValueError(
            f"cells cannot be split below {2**max_distance} fingerprints at this distance"
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct_prints",
    )
    cells = _cells(distinct.select("fingerprint"), max_distance, cell_size)
    edges = map_batches(
        cells, functools.partial(_find_cell_edges, max_distance), "a bigint, b bigint"
    )
    with_components = distinct.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = materialize(
        with_components.withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "names",
    )
    # Salt both joins: near duplicates skew the component key, and exact duplicates skew the fingerprint key.
    component_lookup = materialize(
        salted_join(members, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        ),
        "named",
    )
    return salted_join(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    temp_col = make_temp_column_name(documents, "place")
    canonical_docs = documents.join(
        materialize(canonical_ids, "keepers").toDF(temp_col),
        col("doc_id") == col(temp_col),
        "left_semi",
    )
    ranked = canonical_docs.withColumn(
        temp_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return ranked.filter(col(temp_col) == 1).drop(temp_col)


def _compute_batch_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _cells(fingerprints: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Bucket distinct fingerprints into arrays of size 2 to `cell_size`; every pair within `max_distance` shares one.

    A cell holds the fingerprints that agree on the bits of a mask. Oversized cells are split recursively on their
    remaining bits, which also breaks up large clusters of near duplicates.
    """
    cell_key, finalized = ["mask", "bits"], []
    members = _split_into_bit_blocks(
        fingerprints.withColumn("mask", lit(0).cast("bigint")), [0], max_distance
    )
    while True:
        oversized_cells = materialize(
            members.groupBy(cell_key)
            .count()
            .filter(col("count") > cell_size)
            .select(cell_key),
            "crowded",
        )
        # Safe to collect: the number of masks is bounded by the splitting rule, not by the corpus size.
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        if not masks:
            break
        salt_counts = compute_salt_counts(members, cell_key)
        finalized.append(
            salted_join(members, oversized_cells, cell_key, "anti", salt_counts)
        )
        members_to_split = salted_join(
            members, oversized_cells, cell_key, "semi", salt_counts
        )
        members = materialize(
            _split_into_bit_blocks(members_to_split, masks, max_distance).distinct(),
            "cells",
        )
    grouped = (
        df.groupBy(cell_key).agg(collect_list("fingerprint").alias("prints"))
        for df in [*finalized, members]
    )
    return (
        functools.reduce(DataFrame.union, grouped)
        .filter(size("prints") > 1)
        .select("prints")
    )


def _split_into_bit_blocks(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Split the bits outside each mask into `max_distance + 1` blocks; matching fingerprints agree on at least one."""
    num_blocks, map_entries = max_distance + 1, []
    for mask in masks:
        free_bits = [
            bit
            for bit in (-(1 << 63), *(1 << position for position in range(63)))
            if not mask & bit
        ]
        child_masks = ", ".join(
            f"{mask + sum(free_bits[block::num_blocks])}L"
            for block in range(num_blocks)
        )
        map_entries.append(f"{mask}L, array({child_masks})")
    return members.withColumn(
        "finer", expr(f"explode(map({', '.join(map_entries)})[mask])")
    ).select(
        col("finer").alias("mask"),
        col("fingerprint").bitwiseAND(col("finer")).alias("bits"),
        "fingerprint",
    )


def _find_cell_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        cell_sizes = batch["prints"].value_lengths().to_numpy()
        for row_slice in slice_by_size(cell_sizes, _CODES_PER_INDEX):
            codes = batch["prints"][row_slice].flatten().to_numpy().view(np.uint64)
            index = GrayIndex(
                codes,
                np.repeat(
                    np.arange(row_slice.stop - row_slice.start), cell_sizes[row_slice]
                ),
            )
            fingerprints = index.codes.view(np.int64)
            roots = fingerprints[index.leaders(max_distance)]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": roots[is_non_root]}
            )
