import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tickloom.llm.kd_tree import KdTree
from tickloom.llm.neighbours import (
    RandomProjectionSearch,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tickloom.llm.queries import embedding_neighbours


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def validate_and_compute_recall(results, vectors, query_ids):
    """Validate every score and rank, then return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 2, 5.991), (0.5, 6, 5.348), (0.99, 16, 32.0)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("count", [1, 8, 9, 700])
def test_kd_tree_yields_each_point_once_nearest_first(count):
    rng = np.random.default_rng(count)
    points = rng.integers(0, 6, (count, 3)).astype(float)
    query = rng.random(3) * 5
    batches = list(KdTree(points, leaf_size=8).nearest(query, 2))
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(count))
    assert distances == pytest.approx(((points[indices] - query) ** 2).sum(axis=1))
    assert all(
        previous.max() <= current.min()
        for (_, previous), (_, current) in zip(batches, batches[1:])
    )


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_nearest = KdTree.nearest
    vectors = np.repeat(rng.normal(size=(400, 64)), 20, axis=0) + 0.2 * rng.normal(
        size=(8000, 64)
    )

    def nearest_spy(*args):
        for batch in original_nearest(*args):
            batch_sizes.append(len(batch[0]))
            yield batch

    monkeypatch.setattr(KdTree, "nearest", nearest_spy)
    table = pa.table({"vec_id": np.arange(8000), "embedding": list(vectors)})
    query_ids = range(0, 8000, 100)
    results = RandomProjectionSearch().search(table.take(list(query_ids)), table)
    ranked = [
        (query_id, i % 5 + 1, *rest)
        for i, (query_id, *rest) in enumerate(to_tuples(results))
    ]
    assert validate_and_compute_recall(ranked, vectors, query_ids) >= 0.95
    assert sum(batch_sizes) < 0.05 * 8000 * len(query_ids)


def test_high_recall_on_random_vectors_across_blocks(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(3000, 48)) * np.arange(1, 3001)[:, None]
    )
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    results = to_tuples(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 3 = 0"), vectors_df, block_rows=700
        )
    )
    assert validate_and_compute_recall(results, vectors, range(0, 3000, 3)) >= 0.95


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    duplicate = rng.normal(size=32).tolist()
    vectors_df = create_vectors_df(
        spark,
        [
            (n, duplicate if n % 3 == 0 else rng.normal(size=32).tolist())
            for n in range(1500)
        ],
    )
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id IN (3, 900)"), vectors_df, block_rows=600
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in result_df.collect()] == [
        0,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "score", "rank", "query_id", "length"
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1.0),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
        (3, 1, 2, -cos_45),
        (3, 2, 1, -1.0),
    ]
    assert_rows_equal(find_nearest_neighbours(vectors_df, vectors_df), expected)
    assert (
        find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
        and find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_high_recall_on_sample_data(spark, larger_sample_dir):
    rows = sorted(
        read_sample_rows(larger_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = to_tuples(embedding_neighbours(spark, larger_sample_dir))
    assert validate_and_compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.9
