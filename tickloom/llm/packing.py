"""Pack documents into few fixed-length sequences, splitting only documents that exceed the sequence length.

Bin packing is planned once for the whole corpus from its histogram of piece lengths. Pieces of equal length are
interchangeable, so each is assigned a slot by its rank within that length. Packing efficiency is therefore
independent of the number of executors.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.bin_slack import plan_bins
from tickloom.llm.columns import sanitize_text
from tickloom.llm.tasks import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    sizes_to_offsets,
)
from tickloom.llm.tokenizer import BATCH_BYTES, TokenIds, load_tokenizer
from tickloom.sources.table import materialize

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize `text`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers. Null or empty text yields one piece containing only `end_id`. Each row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        partial(_tokenize_and_split, tokenizer_path, capacity, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, lanes: int = 1024
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, using minimum bin slack packing.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass through, but existing
    `sequence_id` and `offset` columns are replaced. Sequences are numbered from 0 and have no gaps; empty input yields
    no sequences. Pieces of equal length are ranked in `lanes` salt buckets, which spreads the most common length over
    that many tasks. Ties are broken by id, so the result is independent of row order and partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    salt = pmod(xxhash64("doc_id", "piece"), lit(lanes))
    salted = materialize(
        pieces.select("length", salt.alias("lane"), struct("*").alias("item")), "pieces"
    )
    bucket_sizes = materialize(
        salted.groupBy("length", "lane").agg(count("*").alias("size")), "lane_sizes"
    )
    # Collects at most `capacity` lengths, plus one entry for all out-of-range lengths, which the planner rejects.
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(bucket_sizes.groupBy(length).agg(F.sum("size")).collect())
    slot_table = np.array(
        list(_plan_slots(histogram, capacity)), dtype=np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_table.T), names=_SLOT_COLUMNS)
    )

    rank_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("size")
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("item.doc_id", "item.piece")
    )
    ranked = salted.join(
        bucket_sizes.withColumn("earlier", rank_offset), ["length", "lane"]
    ).select("length", "item", (col("earlier") + rank_in_bucket - 1).alias("rank"))
    matches_slot = (col("length") == col("slot_length")) & col("rank").between(
        col("first_rank"), col("last_rank")
    )
    # Safe to broadcast: the number of slots is bounded by the capacity alone; see plan_bins.
    return ranked.join(broadcast(slots), matches_slot).selectExpr(
        "item.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence from the packed output of `tokenize_into_pieces`.

    `ids` is padded to `capacity`, `n_tokens` is the token count excluding padding, and `segments` lists each piece's
    offset, length and document so that a trainer can build attention masks and position ids.
    """
    grouped = packed_pieces.groupBy("sequence_id").agg(
        sort_array(
            collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id",
        call_function(
            "rpad", ids, lit(4 * capacity), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def _tokenize_and_split(
    tokenizer_path: str, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        tokens = load_tokenizer(tokenizer_path).encode(batch["text"]).ended_by(end_id)
        piece_counts = -(-tokens.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        pieces = TokenIds(
            tokens.ids,
            np.append(
                tokens.offsets[doc_indices] + piece_indices * capacity, len(tokens.ids)
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": pieces.lengths,
                "ids": pieces.to_binary(),
            }
        )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each planned combination."""
    next_rank, first_sequence = Counter(), 0
    for combination, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * copies - 1, copies, first_sequence, offset
            next_rank[length] += num_bins * copies
            offset += length * copies
        first_sequence += num_bins
