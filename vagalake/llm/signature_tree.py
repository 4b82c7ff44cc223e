"""Jaccard similarity join within a single task, using a dual-tree traversal of two signature trees.

Each leaf represents a set as a bitmap of its tokens. An internal node stores the bitwise OR of its children's bitmaps
and the range of their sizes. The number of bits two nodes share is an upper bound on the overlap of their descendant
sets, so a pair whose maximum possible similarity is below the threshold is pruned with all its descendants. Tokens
never collide on a bit, so the bound is exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Sizes = TypeVar("Sizes")

FAN_OUT = 4
CHILD_PAIRS = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1)
# Maximum number of 64-bit bitmap words to compare at a time.
TILE_WORDS = 2**17


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity in percent. Checks use integer arithmetic on NumPy arrays or Spark columns."""

    percent: int

    def is_reached(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_in_reach(
        self,
        max_overlap: Sizes,
        least_size: Sizes,
        other_least_size: Sizes,
        max_fn: Callable,
    ) -> Sizes:
        """Check whether sets of at least these sizes can be similar. The best case is the smallest feasible sizes."""
        sizes = max_fn(least_size, max_overlap), max_fn(other_least_size, max_overlap)
        return self.is_reached(max_overlap, *sizes)

    def allows_missing(self, num_missing: Sizes, size: Sizes) -> Sizes:
        """Check whether a set can be similar to one that lacks ``num_missing`` of its tokens."""
        return 100 * num_missing <= (100 - self.percent) * size


class Level(NamedTuple):
    """One tree level, holding each node's bitmap row and the minimum and maximum size of its descendant sets."""

    bitmaps: np.ndarray
    least_sizes: np.ndarray
    greatest_sizes: np.ndarray

    def parents(self) -> Level:
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), self)
        return Level(*(ufunc.reduceat(values, starts) for ufunc, values in reductions))


def exact_bitmaps(sets: pa.Array) -> np.ndarray:
    """Encode each list of distinct tokens as a row of 64-bit words, with one bit per token found in multiple lists."""
    _, token_idx, counts = np.unique(
        pc.list_flatten(sets).to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[token_idx] > 1
    bits = (np.cumsum(counts > 1) - 1)[token_idx[is_shared]]
    rows = pc.list_parent_indices(sets).to_numpy()[is_shared]
    bitmaps = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitmaps


def shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left & right).sum(axis=1, dtype=np.int64)


def similar_pairs(
    left: Level, right: Level | None, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all similar leaf pairs, one tile at a time. If ``right`` is None, self-join ``left``.

    Leaves must be non-empty sets. Pruning is more effective when similar leaves are close together.
    """
    levels = [(left, right or left)]
    while max(len(level.bitmaps) for level in levels[-1]) > 1:
        levels.append((levels[-1][0].parents(), levels[-1][1].parents()))
    tile_size = max(TILE_WORDS // left.bitmaps.shape[1] // FAN_OUT**2, 1)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        lhs, rhs = levels[height]
        is_valid = (left_idx < len(lhs.bitmaps)) & (right_idx < len(rhs.bitmaps))
        if right is None:
            is_valid &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        overlap = shared_bits(lhs.bitmaps[left_idx], rhs.bitmaps[right_idx])
        overlap = np.minimum(
            overlap,
            np.minimum(lhs.greatest_sizes[left_idx], rhs.greatest_sizes[right_idx]),
        )
        is_candidate = threshold.is_in_reach(
            overlap, lhs.least_sizes[left_idx], rhs.least_sizes[right_idx], np.maximum
        )
        pairs = np.array([left_idx[is_candidate], right_idx[is_candidate]])
        if not height:
            yield pairs[0], pairs[1]
            continue
        for start in range(0, pairs.shape[1], tile_size):
            children = (
                FAN_OUT * pairs[:, start : start + tile_size, None]
                + CHILD_PAIRS[:, None]
            )
            stack.append((height - 1, *children.reshape(2, -1)))


def merge_groups(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components in ``roots`` along new edges (union-find), mapping each index to its component's minimum."""
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
