"""A kd-tree for incremental nearest-neighbour search, which lazily yields points in order of distance."""

import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree with median splits on the widest axis. Node 1 is the root; node `i` has children `2i` and `2i + 1`."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        self._leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self._order = np.arange(len(points))
        self._spans = [slice(0, len(points))] * (2 * self._leaves)
        self._low, self._high = np.zeros((2, 2 * self._leaves, points.shape[1]))
        for node in range(1, 2 * self._leaves):
            span = self._spans[node]
            node_points = points[self._order[span]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._leaves:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = len(node_points) // 2
                self._order[span] = self._order[span][
                    np.argpartition(node_points[:, axis], mid)
                ]
                self._spans[2 * node] = slice(span.start, span.start + mid)
                self._spans[2 * node + 1] = slice(span.start + mid, span.stop)
        self._points = points[self._order]

    def nearest(
        self, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points as (row indices, squared distances) in batches that double in size, nearest batch first.

        Nodes are expanded best-first, and only until no unvisited node can hold a closer point for the next batch.
        """
        deltas = np.clip(query, self._low, self._high) - query
        lower_bounds = np.einsum("ij,ij->i", deltas, deltas).tolist()
        queue = [(lower_bounds[1], 1)]
        batch_size = initial_batch_size
        rows = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        while queue or len(rows):
            while queue and np.count_nonzero(distances <= queue[0][0]) < batch_size:
                spans = self._open_leaves(
                    queue, lower_bounds, max(batch_size, len(rows))
                )
                deltas = np.concatenate([self._points[span] for span in spans])
                deltas -= query
                rows = np.concatenate([rows, *(self._order[span] for span in spans)])
                distances = np.concatenate(
                    [distances, np.einsum("ij,ij->i", deltas, deltas)]
                )
            kth = min(batch_size, len(rows)) - 1
            in_batch = distances <= np.partition(distances, kth)[kth]
            yield rows.compress(in_batch), distances.compress(in_batch)
            rows = rows.compress(~in_batch)
            distances = distances.compress(~in_batch)
            batch_size = 2 * batch_size

    def _open_leaves(
        self,
        queue: list[tuple[float, int]],
        lower_bounds: list[float],
        points_needed: int,
    ) -> list[slice]:
        """Pop the nearest leaves until they cover `points_needed` points or the queue is empty; return their spans."""
        spans = []
        while queue and points_needed > 0:
            _, node = heapq.heappop(queue)
            if node < self._leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(queue, (lower_bounds[child], child))
            else:
                spans.append(span := self._spans[node])
                points_needed -= span.stop - span.start
        return spans
