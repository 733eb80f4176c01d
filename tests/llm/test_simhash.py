import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.components import EDGE_BATCH_SIZE, connected_components
from tickloom.llm.gray_index import GrayIndex, gray_rank
from tickloom.llm.queries import simhash_groups
from tickloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)


def compute_reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_roots(codes, max_distance=4):
    """Return the lowest index in each code's connected component, using all-pairs Hamming distances."""
    codes, roots = np.array(codes, dtype=np.uint64), np.arange(len(codes))
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(codes)).min(axis=1)
    ):
        roots = next_roots
    return roots.tolist()


def compute_reference_groups(rows):
    ids, texts = zip(*sorted(rows, key=lambda row: row[0]))
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    return [
        (doc_id, fingerprint, ids[root])
        for doc_id, fingerprint, root in zip(
            ids, fingerprints, compute_reference_roots(fingerprints)
        )
    ]


def signed(code):
    return code - (code >> 63 << 64)


def generate_clustered_codes(seed, count):
    """Generate distinct codes, most 1 to 6 bits from an earlier one, to produce chains of matches and near misses."""
    rng, codes = random.Random(seed), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(
            rng.choice(codes) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return list(dict.fromkeys(codes))


def test_gray_rank_inverts_gray_encoding():
    ranks = np.array([0, 1, 2, 3, 77, 2**40 + 5, 2**64 - 1], dtype=np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
@pytest.mark.parametrize(
    "codes",
    [generate_clustered_codes(1, 900), list(range(0, 6000, 7)), [5, 6, 7]],
    ids=["chains", "dense", "tiny"],
)
def test_index_components_match_brute_force_within_each_cell(codes, max_distance):
    cells = np.sort(np.arange(len(codes)) % 3)
    index = GrayIndex(np.array(codes, dtype=np.uint64), cells)
    roots = index.leaders(max_distance)
    for cell in range(3):
        (positions,) = np.nonzero(cells == cell)
        assert (roots[positions] - positions[0]).tolist() == compute_reference_roots(
            index.codes[positions], max_distance
        )


@pytest.mark.parametrize(
    "links_at_once", [1, EDGE_BATCH_SIZE], ids=["links apart", "links together"]
)
def test_connected_components_handles_chains_stars_and_self_loops(spark, links_at_once):
    chain = list(itertools.pairwise(range(150)))
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (7000, 7000), (-1, -2)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in to_tuples(connected_components(edges_df, links_at_once)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(150)),
        list(range(1000, 1200)),
    ]


@pytest.mark.parametrize("cell_size", [40, 8192], ids=["crowded cells", "roomy cells"])
def test_grouping_preserves_edges_across_cells(spark, cell_size):
    codes = generate_clustered_codes(2, 700) + [0] * 300
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, codes))), "doc_id bigint, fingerprint bigint"
    )
    assert_rows_equal(
        group_fingerprints(fingerprints_df, 4, cell_size).drop("fingerprint"),
        list(enumerate(compute_reference_roots(codes))),
    )


def test_edge_case_groups_match_brute_force(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (30, long_text),
        (31, long_text.upper() + " more"),
        (32, "a b c d e"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "ONE"), (None, "alone")]),
        "fingerprint",
    )
    expected = [
        *compute_reference_groups(rows),
        (None, compute_reference_fingerprint("one"), 3),
        (None, compute_reference_fingerprint("alone"), None),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents_df),
        [
            (doc_id, signed(fingerprint), group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (5, text),
        (9, text + " tail"),
        (7, "other"),
        (2, None),
        (8, ""),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "place"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, None, "mine", "mine", "mine")
            for row in [(5, text), (7, "other"), (2, None)]
        ],
    )


def test_empty_input_produces_no_groups(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_reference_groups(rows)
    ]
    assert_rows_equal(simhash_groups(spark, sample_dir), expected)
