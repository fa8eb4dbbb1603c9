"""Vantage-point trees that co-locate all pairs of 64-bit values within a given Hamming distance.

A node measures each value's distance to its vantage point. By the triangle inequality, values at
most ``reach`` apart have distances that differ by at most ``reach``. The inner branch therefore
takes distances up to ``radius + reach`` and the outer branch those above ``radius``. They overlap
at the boundary, so every close pair falls within one branch and each can be searched independently.

Over all 64 bits, the overlap would contain nearly 40% of the values and prune very little. Instead,
three trees each cover a third of the bits. Values that differ in k bits differ in at most
``k // 3`` bits of at least one third, which narrows the overlap without missing any pair.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from changewake.llm.buffers import expand_counts

NUM_TREES = 3
# Sharding uses contiguous bit ranges; search uses interleaved bits, which still vary in a shard.
_SHARD_MASKS = [
    sum(1 << bit for bit in range(64) if bit * NUM_TREES // 64 == t)
    for t in range(NUM_TREES)
]
_SEARCH_MASKS = [
    sum(1 << bit for bit in range(64) if bit % NUM_TREES == t) for t in range(NUM_TREES)
]

_LEAF_SIZE = 384
_COMPARISON_BATCH_SIZE = 2**20
_CANDIDATES, _WITNESSES = 8, 256
# A split that leaves more than this fraction of the pairs is not worth the replication it causes.
_MAX_REMAINING_PAIR_RATIO = 0.85


class Split(NamedTuple):
    """A tree node's split. The fields may also be arrays, holding one split per input value."""

    mask: np.uint64
    vantage: np.uint64
    radius: int

    def sides(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks that select the values for the inner and outer branches."""
        distances = np.bitwise_count((values ^ self.vantage) & self.mask)
        return distances <= self.radius + reach, distances > self.radius


def _find_best_split(values: np.ndarray, mask: int, reach: int) -> Split | None:
    """Search sampled vantage points and all radii for the split that minimizes comparisons."""
    sample = values[:: -(-len(values) // _WITNESSES)]
    candidates = sample[:: -(-len(sample) // _CANDIDATES)]
    distances = np.bitwise_count((candidates[:, None] ^ sample) & np.uint64(mask))
    counts = np.stack([np.bincount(row, minlength=65) for row in distances])
    cdf = counts.cumsum(axis=1) / len(sample)
    pair_ratios = cdf[:, reach:] ** 2 + (1 - cdf[:, : 65 - reach]) ** 2
    best_index, radius = np.unravel_index(pair_ratios.argmin(), pair_ratios.shape)
    if pair_ratios[best_index, radius] > _MAX_REMAINING_PAIR_RATIO:
        return None
    return Split(np.uint64(mask), candidates[best_index], int(radius))


@dataclass(frozen=True)
class ShardForest:
    """The top levels of the trees, as arrays indexed by node. The leaves define the shards."""

    splits: Split
    inner_child: np.ndarray
    """Index of the inner child, or 0 for a leaf. The outer child is at the next index."""
    blocks: np.ndarray
    """Number of hash blocks per leaf; each pair of blocks forms a shard. A leaf has one shard,
    unless it is too large and its values are too similar for any vantage point to split."""
    reach: int

    @classmethod
    def fit(cls, sample: np.ndarray, per_shard: float, max_distance: int) -> Self:
        """Split to at most ``per_shard`` sampled values per leaf. Any sample gives exact recall."""
        reach = max_distance // NUM_TREES
        masks = _SHARD_MASKS if len(sample) > per_shard else _SHARD_MASKS[:1]
        queue = deque((sample, mask) for mask in masks)
        nodes = []
        while queue:
            values, mask = queue.popleft()
            split = (
                _find_best_split(values, mask, reach)
                if len(values) > per_shard
                else None
            )
            if split:
                nodes.append((*split, len(nodes) + len(queue) + 1, 0))
                queue += [(values[side], mask) for side in split.sides(values, reach)]
            else:
                num_blocks = max(2, int(np.ceil(2 * len(values) / per_shard)))
                nodes.append((np.uint64(0), np.uint64(0), 0, 0, num_blocks))
        *split_fields, inner_child, num_blocks = map(np.array, zip(*nodes))
        return cls(Split(*split_fields), inner_child, num_blocks, reach)

    def route(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices into ``values`` with the ``leaf`` and ``tile`` of each assigned shard."""
        rows, nodes = expand_counts(
            np.full(len(values), min(NUM_TREES, len(self.blocks)))
        )
        while len(rows):
            is_leaf = self.inner_child[nodes] == 0
            yield self._tiles(values, rows[is_leaf], nodes[is_leaf])
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            splits = Split(*(field[nodes] for field in self.splits))
            inner, outer = splits.sides(values[rows], self.reach)
            children = self.inner_child[nodes]
            rows = np.concatenate([rows[inner], rows[outer]])
            nodes = np.concatenate([children[inner], children[outer] + 1])

    def _tiles(self, values: np.ndarray, rows: np.ndarray, leaves: np.ndarray) -> tuple:
        source_indices, offsets = expand_counts(self.blocks[leaves] - 1)
        rows = rows[source_indices]
        leaves = leaves[source_indices]
        num_blocks = self.blocks[leaves]
        hashes = values[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        block = hashes.astype(np.int64) * num_blocks >> 32
        paired_block = (block + 1 + offsets) % num_blocks
        return (
            rows,
            leaves,
            np.minimum(block, paired_block) * num_blocks
            + np.maximum(block, paired_block),
        )


def find_connected_components(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Link pairs within ``max_distance`` and label each value by its component's lowest index."""
    parents = np.arange(len(values))
    for leaf in _leaves(values, max_distance // NUM_TREES):
        leaf_values = values[leaf]
        step = max(1, min(_LEAF_SIZE // 4, _COMPARISON_BATCH_SIZE // len(leaf)))
        for start in range(0, len(leaf), step):
            is_close = (
                np.bitwise_count(
                    leaf_values[start : start + step, None] ^ leaf_values[start:]
                )
                <= max_distance
            )
            if np.count_nonzero(is_close) > len(is_close):
                left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
                _union(parents, leaf[start + left], leaf[start + right])
    return _find_roots(parents, np.arange(len(values)))


def _leaves(values: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Yield each leaf's indices into ``values``. Every close pair shares at least one leaf."""
    masks = _SEARCH_MASKS if len(values) > _LEAF_SIZE else _SEARCH_MASKS[:1]
    stack = [(np.arange(len(values)), mask) for mask in masks]
    while stack:
        rows, mask = stack.pop()
        node_values = values[rows]
        split = (
            _find_best_split(node_values, mask, reach)
            if len(rows) > _LEAF_SIZE
            else None
        )
        if split:
            stack += [(rows[side], mask) for side in split.sides(node_values, reach)]
        elif len(rows) > 1:
            yield rows


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        ancestors = parents[nodes]
        if np.array_equal(parents[ancestors], ancestors):
            return ancestors
        parents[nodes] = parents[ancestors]
