"""Connected components for graphs of any size, using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, min_by

from tickloom.llm.hash_arrays import hash_rows
from tickloom.llm.tasks import Batches, map_batches
from tickloom.operators.salting import compute_salt_counts, salted_join
from tickloom.sources.table import materialize

EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return the `component` of each `node` connected to another, given edges between the bigint nodes `a` and `b`.

    A component is labelled with one of its node IDs. Each iteration runs union-find on batches of about `batch_size`
    edges. Every node takes its lowest-hash root as its label, and nodes with the same label are contracted. Hash order
    is independent of the graph, so even a path with its edges in separate batches takes O(log n) iterations.
    Adjacency lists are never collected, joins on hub nodes are salted, and each iteration is materialized to shared storage.
    """
    root_mappings = []
    edges = _drop_loops_and_duplicates(edges)
    while not edges.isEmpty():
        local_roots = map_batches(
            edges,
            lambda batches: _find_local_roots(batches, batch_size),
            "node long, offer long, hash long",
        )
        roots = materialize(
            local_roots.groupBy("node").agg(min_by("offer", "hash").alias("leader")),
            "leaders",
        )
        root_mappings.append(roots)
        edges = _drop_loops_and_duplicates(_relabel_edges(edges, roots))

    components = (root_mappings.pop() if root_mappings else edges).toDF(
        "node", "component"
    )
    for roots in reversed(root_mappings):
        joined = salted_join(
            roots, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def union_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of the indices `left` and `right` in place. `parent` maps each index to the lowest in its set."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent[:] = grandparent


def _find_local_roots(batches: Batches, batch_size: int) -> Batches:
    """Map each node in each edge batch to the lowest-hash node reachable within that batch."""
    for endpoints in _batch_edges(batches, batch_size):
        # Hashing a single 64-bit value is a bijection, so distinct nodes have distinct hashes.
        hashed = hash_rows([endpoints.ravel()]).view(np.int64)
        hashes, first_indices, inverse_indices = np.unique(
            hashed, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        parent = np.arange(len(hashes))
        union_components(parent, *inverse_indices.reshape(endpoints.shape))
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[parent], "hash": hashes[parent]}
        )


def _batch_edges(batches: Batches, batch_size: int) -> Iterator[np.ndarray]:
    """Yield consecutive edges as endpoint arrays of shape (2, n), where n is less than twice `batch_size`."""
    buffer, count = [], 0
    for chunk in (
        chunk for batch in batches for chunk in pa.table(batch).to_batches(batch_size)
    ):
        buffer.append(np.stack([chunk["a"], chunk["b"]]))
        count += len(chunk)
        if count >= batch_size:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _relabel_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its root."""
    salt_counts = compute_salt_counts(
        edges.select(explode(array("a", "b")).alias("node")), ["node"]
    )
    for endpoint in ("a", "b"):
        joined = salted_join(
            edges.withColumnRenamed(endpoint, "node"),
            roots,
            ["node"],
            lanes=salt_counts,
        )
        edges = joined.drop("node").withColumnRenamed("leader", endpoint)
    return edges


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "links")
