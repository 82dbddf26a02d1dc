"""Best-fit decreasing bin packing, computed from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are bins with equal free space. The algorithm can
therefore process contiguous ranges of them in bulk, and the plan size is bounded by a function of
the capacity alone: each length opens at most two ranges of bins, and filling a range with as many
pieces as fit uses over half its free space. A segment tree over the remaining capacities finds the
best-fitting open bin in logarithmic time, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for the pieces of one length with indices in ``[first_piece, stop_piece)``.

    Consecutive bins from ``first_bin`` each receive ``per_bin`` pieces, starting at ``offset``.
    """

    length: int
    first_piece: int
    stop_piece: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space with a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of bins with ``free_space`` left, ignoring full bins and empty ranges."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting ``(free_space, bins)`` for ``length``, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place ``counts[length]`` pieces of each length from 1 to ``capacity``, longest first."""
    open_bins, n_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            free_space, bins = open_bins.take_tightest(length) or (capacity, None)
            # Once selected, a bin remains the best fit until no more pieces of this length fit.
            per_bin = min(free_space // length, n_remaining)
            if bins is None:
                bins = range(n_bins, n_bins + n_remaining // per_bin)
                n_bins = bins.stop
            used_bins = bins[: n_remaining // per_bin]
            open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            stop = n_placed + per_bin * len(used_bins)
            yield Placement(
                length, n_placed, stop, used_bins.start, per_bin, capacity - free_space
            )
            n_placed = stop
