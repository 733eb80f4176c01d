"""Minimum bin slack heuristic for bin packing: fill each bin with the fullest combination of remaining lengths.

It operates on a histogram of lengths, so its cost depends on the capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, number of bins) pairs that together pack every item in `counts`.

    A combination stays the fullest until one of its lengths has too few items, so all its bins are allocated at once.
    That leaves under half of that length's items, and fewer than `capacity`, so there are at most
    capacity * (log2(capacity) + 2) combinations.
    """
    remaining = {
        length: count for length, count in sorted(counts.items(), reverse=True) if count
    }
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    while remaining:
        combination = find_fullest_combination(remaining, capacity)
        num_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= num_bins * copies
            if not remaining[length]:
                del remaining[length]
        yield combination, num_bins


def find_fullest_combination(counts: Mapping[int, int], capacity: int) -> Counter:
    """Find the fullest bin that includes the longest item. `counts` must be ordered by descending length.

    That item must be packed eventually, and placing it first avoids running out of short items to pair with long ones.
    """
    longest = next(iter(counts))
    remaining = {**counts, longest: counts[longest] - 1}
    return Counter({longest: 1}) + _solve_subset_sum(remaining, capacity - longest)


def _solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset, where bit `s` is set if a subset of the items seen so far sums to `s`.

    Items are processed longest first and the search stops at an exact fit, so short items are used only when needed.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in _binary_split_counts(counts, capacity):
        steps.append((length, copies, reachable))
        reachable |= (reachable << length * copies) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, copies, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _binary_split_counts(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4, ... copies, which can sum to any count that fits."""
    for length, count in counts.items():
        remaining = min(count, capacity // length)
        copies = 1
        while remaining > 0:
            yield length, min(copies, remaining)
            remaining, copies = remaining - copies, copies * 2
