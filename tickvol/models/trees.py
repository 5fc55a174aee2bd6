"""Decision tree nodes and vectorised batch scoring of tree ensembles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
# Small enough for a batch's bitsets to fit in the CPU cache.
ROWS_PER_BATCH = 256


class Node(NamedTuple):
    """A tree node: either a ``leaf`` value or a split that routes values below ``cut`` left."""

    tree_no: int
    node_no: int
    feature_no: int | None = None
    cut: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf: float | None = None


class LeafLookup:
    """Bitset index that finds each row's leaves without traversing the trees.

    A row reaches a leaf when every feature lies within that leaf's bounds. Each bin between two
    split thresholds of a feature therefore has a bitset of reachable leaves, and a row's leaves
    are the intersection of one bitset per feature. The cost does not depend on tree depth.
    """

    def __init__(self, trees: Sequence[Mapping[int, Node]], n_features: int) -> None:
        bounds = [-np.inf] * n_features, [np.inf] * n_features
        # Each word holds leaves from a single tree, so a row has at most one bit set per word.
        words = [
            word
            for tree in trees
            for word in batched(_iter_leaves(tree, 0, *bounds), WORD_BITS)
        ]
        leaves = (
            (i, bit, *leaf)
            for i, word in enumerate(words)
            for bit, leaf in enumerate(word)
        )
        self._word, bit, value, low, high = map(np.array, zip(*leaves))
        self._mask = np.uint64(1) << bit.astype(np.uint64)
        self._values = np.zeros((len(words), WORD_BITS + 1))
        self._values[self._word, bit] = value
        self._cuts, self._spans = [], []
        for endpoints in np.stack([low, np.maximum(low, high)]).transpose(2, 0, 1):
            cuts = np.unique(endpoints)
            self._cuts.append(cuts)
            self._spans.append(
                cuts.searchsorted(endpoints).astype(np.min_scalar_type(len(cuts)))
            )

    def total(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the sum of each row's leaf values, given an array of finite values per feature."""
        feature_bins = [
            cuts.searchsorted(x, "right") - 1 for cuts, x in zip(self._cuts, features)
        ]
        word_offsets = np.arange(0, self._values.size, WORD_BITS + 1)
        result = np.empty(len(features[0]))
        for start in range(0, len(result), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            bitsets = (
                table[bins[batch]] for table, bins in zip(self._admitted, feature_bins)
            )
            leaf_mask = next(bitsets)
            for bitset in bitsets:
                leaf_mask &= bitset
            # A zero word underflows and indexes the padding slot after the last bit, which holds 0.
            bit_index = np.bitwise_count(leaf_mask - 1)
            result[batch] = self._values.take(word_offsets + bit_index).sum(axis=1)
        return result

    @cached_property
    def _admitted(self) -> list[np.ndarray]:
        """Per-feature bitsets by bin and word, built lazily on executors to keep plans small."""
        tables = []
        for cuts, span in zip(self._cuts, self._spans):
            toggles = np.zeros((len(cuts), len(self._values)), np.uint64)
            for endpoint in span:
                np.bitwise_xor.at(toggles, (endpoint, self._word), self._mask)
            tables.append(np.bitwise_xor.accumulate(toggles))
        return tables


def _iter_leaves(
    tree: Mapping[int, Node], node_no: int, low: list[float], high: list[float]
) -> Iterator[tuple[float, list[float], list[float]]]:
    """Yield each leaf value in a subtree with its per-feature bounds ``[low, high)``."""
    node = tree[node_no]
    if node.leaf is not None:
        yield node.leaf, low, high
        return
    left_high, right_low = high.copy(), low.copy()
    left_high[node.feature_no] = min(high[node.feature_no], node.cut)
    right_low[node.feature_no] = max(low[node.feature_no], node.cut)
    yield from _iter_leaves(tree, node.left_no, low, left_high)
    yield from _iter_leaves(tree, node.right_no, right_low, high)
