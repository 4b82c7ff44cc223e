"""Batched inner product search, pruned by propagating score bounds along a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. Each anchor therefore inherits per-candidate bounds from its parent in a minimum
spanning tree, and only scores the candidates whose bounds overlap its target score range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Prevents rounding error in square roots from making the bounds too tight.
TOLERANCE_FACTOR = 1 + 1e-9
# Integers below this limit are exact in float64, which is much faster to multiply.
FLOAT64_EXACT_INT_LIMIT = 2.0**53


class TopKWindow:
    """Tracks the top ``size`` candidates with scores in ``[low, high]``, breaking ties by smallest ID.

    IDs are deduplicated, keeping the highest score. Once the window is full, ``low`` rises to its lowest score.
    """

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.size, self.low, self.high = size, low, high
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if not len(in_range):
            return
        ids = np.concatenate([self.ids, ids[in_range]])
        scores = np.concatenate([self.scores, scores[in_range]])
        best_scores: dict[int, float] = {}
        for index in np.lexsort((ids, -scores)):
            best_scores.setdefault(ids[index], scores[index])
            if len(best_scores) == self.size:
                self.low = scores[index]
                break
        self.ids, self.scores = np.array(list(best_scores)), np.array(
            list(best_scores.values())
        )


class AnchorTree:
    """A minimum spanning tree of integer vectors (Prim's algorithm). The first vector's parent is the origin."""

    def __init__(self, anchors: np.ndarray) -> None:
        self.anchors = vectors = anchors.astype(float)
        sq_norms = np.einsum("ad,ad->a", vectors, vectors)
        parents = np.zeros(len(vectors), int)
        min_sq_distances = np.full(len(vectors), np.inf)
        unvisited = np.ones(len(vectors), bool)
        visit_order = [0]
        while len(visit_order) < len(vectors):
            unvisited[current := visit_order[-1]] = False
            sq_distances = (
                sq_norms + sq_norms[current] - 2 * (vectors @ vectors[current])
            )
            is_closer = unvisited & (sq_distances < min_sq_distances)
            min_sq_distances[is_closer], parents[is_closer] = (
                sq_distances[is_closer],
                current,
            )
            visit_order.append(
                int(np.where(unvisited, min_sq_distances, np.inf).argmin())
            )

        edge_vectors = vectors - vectors[parents]
        edge_vectors[0] = vectors[0]
        self.edges = TOLERANCE_FACTOR * np.linalg.norm(edge_vectors, axis=1)
        self.longest = np.sqrt(sq_norms.max())
        subtree_sizes = np.ones(len(vectors), int)
        self.children = [[] for _ in visit_order]
        for anchor in reversed(visit_order[1:]):
            subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        # Visit the largest subtree last so that only O(log n) parents' bounds are in memory at a time.
        for anchor in sorted(
            visit_order[1:], key=lambda anchor: -subtree_sizes[anchor]
        ):
            self.children[parents[anchor]].append(anchor)

    def scan(
        self, candidates: np.ndarray, windows: Sequence[Sequence[TopKWindow]]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (anchor, indices, exact scores) for candidates whose bounds overlap the anchor's ``windows`` range."""
        candidates = candidates.astype(float)
        norms = np.linalg.norm(candidates, axis=1)
        if self.longest * norms.max(initial=0) >= FLOAT64_EXACT_INT_LIMIT:
            raise ValueError(
                "The scores are too large to be exact; choose a smaller scale."
            )
        stack = [(0, np.zeros(len(candidates)), np.zeros(len(candidates)))]
        while stack:
            anchor, centers, radii = stack.pop()
            radii = radii + self.edges[anchor] * norms
            low = min((window.low for window in windows[anchor]), default=np.inf)
            high = max((window.high for window in windows[anchor]), default=-np.inf)
            overlapping = np.flatnonzero(
                (centers + radii >= low) & (centers - radii <= high)
            )
            if len(overlapping):
                indexer = (
                    slice(None) if len(overlapping) == len(candidates) else overlapping
                )
                scores = candidates[indexer] @ self.anchors[anchor]
                centers = centers.copy()
                centers[indexer], radii[indexer] = scores, 0
                yield anchor, overlapping, scores
            stack += [(child, centers, radii) for child in self.children[anchor]]
