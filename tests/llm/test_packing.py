import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.bin_slack import find_fullest_combination, plan_bins
from tickloom.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tickloom.llm.queries import PACKING_TOKENIZER, packed_sequences
from tickloom.llm.tokenizer import get_tokenizer_path


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(PACKING_TOKENIZER, (text for _, text in rows)),
    ):
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_get_sequence_lengths(packed_rows, capacity):
    """Assert that sequences fit the capacity without gaps or overlaps, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id int, piece int, length int")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_finds_fullest_combination_containing_longest_item(lengths):
    longest, *others = sorted(lengths, reverse=True)
    sums = (
        longest + sum(subset)
        for size in range(len(lengths))
        for subset in itertools.combinations(others, size)
    )
    combination = find_fullest_combination(Counter([longest, *others]), 30)
    assert combination <= Counter(lengths)
    assert sum(combination.elements()) == max(total for total in sums if total <= 30)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_bin_plan_has_bounded_size_and_uses_each_item_once(counts):
    plan = list(plan_bins(counts, 64))
    packed_counts = Counter()
    for combination, num_bins in plan:
        assert sum(combination.elements()) <= 64
        packed_counts.update(
            {length: copies * num_bins for length, copies in combination.items()}
        )
    assert packed_counts == counts
    assert len(plan) <= 64 * 8


def test_finds_exact_fits_where_first_fit_decreasing_fails(spark):
    packed_rows = to_dicts(
        pack_pieces(
            create_pieces_df(spark, [5, 4, 4, 3, 2, 2] * 50), capacity=10, lanes=7
        )
    )
    assert validate_and_get_sequence_lengths(packed_rows, 10) == dict.fromkeys(
        range(100), 10
    )


def test_tie_breaking_is_independent_of_partitioning_and_row_order(spark):
    pieces_df = create_pieces_df(spark, [3] * 60 + [7] * 20 + [10] * 40)
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 10),
        pack_pieces(pieces_df.orderBy(-pieces_df.doc_id).coalesce(1), 10),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_pieces_df(spark, [5, length]), 10)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 20_000)),
        (21, "a " * 63),
        (22, "a " * 64),
    ]
    rows += [(3, "one"), (None, "no id")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "length", "ids"
    )
    pieces_df = tokenize_into_pieces(
        documents_df, get_tokenizer_path(PACKING_TOKENIZER), 64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "lane", "rank"), 64
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        list(expected_pieces(rows, 64)),
    )
    assert_rows_equal(
        packed_df.select("lane", "rank", "`odd.name`").distinct(), [("mine",) * 3]
    )

    unpacked = []
    for sequence in to_dicts(assemble_sequences(packed_df, 64, pad_id=7)):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == 64 and set(ids[sequence["n_tokens"] :]) <= {7}
        for segment in sequence["segments"]:
            unpacked.append(
                (
                    segment["doc_id"],
                    segment["piece"],
                    ids[segment["offset"] :][: segment["length"]].tobytes(),
                )
            )
    assert Counter(unpacked) == Counter(
        (row[0], row[1], row[4]) for row in expected_pieces(rows, 64)
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).isEmpty()


def test_sample_packs_within_one_percent_of_lower_bound(spark, larger_sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(larger_sample_dir, "documents")
    ]
    packed_df = packed_sequences(spark, larger_sample_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = validate_and_get_sequence_lengths(to_dicts(packed_df), 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
