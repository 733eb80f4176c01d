"""A hierarchical index of 64-bit codes in Gray order, for Hamming distance range search.

Adjacent codes in Gray order share most of their leading bits. Each node stores the bits common to all its codes,
excluding those already covered by its parent. A search accumulates the distance as it descends, so each bit is
compared once per subtree, and prunes a subtree as soon as the distance exceeds the threshold (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.components import union_components
from tickloom.llm.tasks import sizes_to_offsets, find_run_starts

_FANOUT = 4
# Number of searches expanded per batch. Bounds memory regardless of how many codes match.
_SEARCH_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class _TreeLevel:
    """The nodes at one tree level. Node `i` covers a range of codes starting at `first[i]`, its representative."""

    first: np.ndarray
    mask: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per cell of codes. Cell ids must be contiguous from 0; `self.codes` is in index order."""

    def __init__(self, codes: np.ndarray, cell_ids: np.ndarray) -> None:
        order = np.lexsort((gray_rank(codes), cell_ids))
        self.codes = codes[order]
        self._cells = cell_ids[order]
        self._levels = [self._level(np.arange(len(codes)))]
        while len(self._levels[-1].first) > self._cells[-1] + 1:
            self._levels.append(self._parents_of(self._levels[-1]))

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges as pairs of positions whose codes share a cell and are at most `max_distance` bits apart.

        The edges are a subset of all such pairs with the same connected components. Each code searches only earlier
        codes. A subtree whose codes are all guaranteed to match yields a single edge, to its first code.
        """
        queries = np.arange(len(self.codes))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                self._cells,
                np.zeros(len(queries), dtype=np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distance = stack.pop()
            level = self._levels[height]
            first = level.first[nodes]
            distance = distance + np.bitwise_count(
                (self.codes[queries] ^ self.codes[first]) & level.mask[nodes]
            )
            is_candidate = (distance <= max_distance) & (first < queries)
            is_match = is_candidate & (
                distance + level.open_bits[nodes] <= max_distance
            )
            yield queries[is_match], first[is_match]
            pending = np.flatnonzero(is_candidate & ~is_match)
            for start in range(0, len(pending), _SEARCH_BATCH_SIZE):
                batch = pending[start : start + _SEARCH_BATCH_SIZE]
                parent, child = _expand_ranges(
                    level.children[nodes[batch]], level.children[nodes[batch] + 1]
                )
                stack.append(
                    (height - 1, queries[batch][parent], child, distance[batch][parent])
                )

    def leaders(self, max_distance: int) -> np.ndarray:
        """Return, for each position, the smallest position in its connected component."""
        roots = np.arange(len(self.codes))
        for left, right in self.links(max_distance):
            union_components(roots, left, right)
        return roots

    def _level(self, starts: np.ndarray) -> _TreeLevel:
        differing_bits = np.bitwise_or.reduceat(
            self.codes, starts
        ) ^ np.bitwise_and.reduceat(self.codes, starts)
        return _TreeLevel(starts, ~differing_bits, np.bitwise_count(differing_bits))

    def _parents_of(self, child_level: _TreeLevel) -> _TreeLevel:
        """Build the parent level from groups of up to `_FANOUT` nodes in a cell, moving shared bits to the parent."""
        cell_ids = self._cells[child_level.first]
        starts = np.flatnonzero(
            (np.arange(len(cell_ids)) - find_run_starts(cell_ids)[cell_ids]) % _FANOUT
            == 0
        )
        parent_level = self._level(child_level.first[starts])
        parent_level.children = np.append(starts, len(cell_ids))
        child_level.mask &= ~np.repeat(
            parent_level.mask, np.diff(parent_level.children)
        )
        return parent_level


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(stops - starts)[:-1])[range_indices],
    )
