"""Approximate nearest-neighbour search by cosine similarity, using a small index of Gaussian random projections.

After projection to m dimensions, a squared distance equals the true one times a chi-square variable with m degrees
of freedom. Candidates are therefore verified in order of projected distance, stopping once any point as close as the
k-th best would have been seen with the requested confidence (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor
Queries in High Dimensional Euclidean Space with a Tiny Index", VLDB 2014). Each true neighbour is found with that
confidence regardless of the data distribution, which only affects how early the search terminates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tickloom.llm.kd_tree import KdTree
from tickloom.llm.tasks import make_package_importable

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_INITIAL_BATCH_SIZE = 128
# Added to the k-th squared distance so that ties are not lost to rounding error.
_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile at `probability` for an even number of `degrees` of freedom."""
    if degrees < 2 or degrees % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs an even number of degrees and a probability strictly between 0 and 1"
        )
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


@dataclass(frozen=True)
class RandomProjectionSearch:
    """Top-`k` search that finds each neighbour with `confidence`, using an even number of seeded `projections`."""

    k: int = 5
    confidence: float = 0.95
    projections: int = 16
    seed: int = 0

    def search(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the top `k` matches found per query. Both tables need `vec_id` and valid vectors of equal length."""
        if not len(queries) or not len(candidates):
            return _NEIGHBOUR_SCHEMA.empty_table()
        (query_ids, query_vectors), (ids, vectors) = _normalise_vectors(
            queries
        ), _normalise_vectors(candidates)
        projection = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.projections)
        )
        tree = KdTree(vectors @ projection)
        distance_scale = chi_square_quantile(self.confidence, self.projections)
        results = []
        for query_id, query in zip(query_ids, query_vectors):
            top_ids = np.empty(0, dtype=np.int64)
            scores = np.empty(0)
            distance_bound = math.inf
            for indices, projected_distances in tree.nearest(
                query @ projection, max(_INITIAL_BATCH_SIZE, self.k)
            ):
                indices = indices[
                    (projected_distances <= distance_bound) & (ids[indices] != query_id)
                ]
                similarities = np.einsum(
                    "ij,j->i", vectors.take(indices, axis=0), query
                )
                top_ids, scores = self._best_of(
                    np.append(top_ids, ids[indices]), np.append(scores, similarities)
                )
                if len(top_ids) == self.k:
                    distance_bound = distance_scale * (2 - 2 * scores[-1] + _TOLERANCE)
                if projected_distances.max() > distance_bound:
                    break
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    def _best_of(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(ids) > self.k:
            in_top_k = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[in_top_k], scores[in_top_k]
        order = np.lexsort((ids, -scores))[: self.k]
        return ids[order], scores[order]


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    method: RandomProjectionSearch = RandomProjectionSearch(),
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate neighbours: `query_id`, 1-based `rank`, `vec_id` and the exact cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A candidate with the query's own id is
    skipped, and ties are broken by the smaller id. Rows with a null id are dropped, as are vectors that are null,
    empty, all zero, or contain a null or non-finite value. Only vectors of equal length are compared, and duplicate
    rows count once.

    Both inputs are hash-partitioned by id into blocks of about `block_rows`, so duplicate vectors do not cause skew.
    Each task indexes one candidate block and searches it for one query block.
    """
    make_package_importable(candidates.sparkSession)
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        bucketed = _select_valid_vectors(df).withColumn(
            block_col, pmod(F.hash("vec_id"), lit(num_blocks))
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return replicated.withColumn("length", size("embedding")).groupBy(
            "query_block", "candidate_block", "length"
        )

    query_groups = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    neighbours = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda query_table, candidate_table: method.search(
            query_table, candidate_table
        ),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= method.k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        # Spark orders NaN above infinity, so this also rejects NaN.
        return F.abs(value) < math.inf

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_rows = df.filter(col("vec_id").isNotNull() & is_valid)
    return valid_rows.select(col("vec_id").cast("bigint"), "embedding").distinct()


def _normalise_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their L2-normalised float64 vectors."""
    table = table.select(["vec_id", "embedding"]).sort_by("vec_id")
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return table["vec_id"].to_numpy(), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
