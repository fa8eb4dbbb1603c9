"""Best-fit-decreasing bin packing in O(log capacity) per item.

The search follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterable, Sized
from typing import TypeVar

Item = TypeVar("Item", bound=Sized)


class OpenBins:
    """A segment tree that indexes open bins by remaining capacity.

    Leaf ``r`` holds ``r`` if some bin has exactly that capacity left, and 0 otherwise. An internal
    node holds the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``, if any; return its index and remaining capacity."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_index, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._most[node] = value
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(items: Iterable[Item], capacity: int) -> list[list[Item]]:
    """Pack items of length 1 to ``capacity`` into bins, breaking length ties by input order."""
    bins: list[list[Item]] = []
    open_bins = OpenBins(capacity)
    for item in sorted(items, key=len, reverse=True):
        bin_index, remaining = open_bins.take_tightest(len(item)) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if remaining > len(item):
            open_bins.add(bin_index, remaining - len(item))
    return bins
