"""An inverted index that generates candidate passage pairs for cosine search, with no false negatives.

A match contains a given fraction of an item's IDF weight, or most of a 32-word excerpt. The item's most common words,
which cannot reach either threshold on their own, are not indexed and are assumed to be present. Every match therefore
contains a known minimum of indexed words, and all passages around positions that reach it are compared with the item's.
The cost scales with the occurrences of rare words rather than with the cross product of the two sets of passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from vagalake.llm.latent import PASSAGE_WORDS, Passages, hashes_to_term_ids
from vagalake.llm.words import concat_ranges, run_starts

# Fractions of a match's weight that an item's unindexed words may account for. The first that leaves EXCERPT_HITS
# indexed words per excerpt is used. Both settings trade lookups against cosine computations without affecting results.
UNLISTED_SHARES = (0.5, 0.35, 0.2, 0.1, 0)
EXCERPT_HITS = 8
FILTER_SLOTS = 2**22
# Approximate maximum number of postings that a task expands at a time.
TILE_POSTINGS = 2**19
# Weights are rounded up to integer multiples of this unit before summing.
WEIGHT_UNIT = 2**-12


class PassageIndex:
    """Index of item passages. Each passage pair aligns an item with a text span, padded by ``margins`` words per side.

    A match needs ``min_share`` of the item's weight in that span, or ``excerpt_words`` of 32 consecutive words within 64.
    """

    def __init__(
        self,
        passages: Passages,
        idf: np.ndarray,
        margins: np.ndarray,
        min_share: float,
        excerpt_words: int,
    ) -> None:
        hashes = passages.words.hashes
        lengths = passages.words.per_text
        item_ids = np.repeat(np.arange(len(lengths)), lengths)
        weights = idf[hashes_to_term_ids(hashes)].astype(float)
        min_weights = min_share * np.bincount(item_ids, weights, len(lengths))
        is_indexed, unindexed_in_excerpt = _select_indexed_words(
            passages, item_ids, weights, min_weights, excerpt_words - EXCERPT_HITS
        )
        min_weights = min_weights - np.bincount(
            item_ids, weights * ~is_indexed, len(lengths)
        )
        self.least_weights = np.maximum(min_weights // WEIGHT_UNIT, 1).astype(np.int64)
        self.least_words = np.maximum(excerpt_words - unindexed_in_excerpt, 1)
        self.margins = margins
        self.reaches = lengths + 2 * margins
        self.starts = passages.starts
        self.passage_bounds = np.searchsorted(
            passages.text, np.arange(len(lengths) + 1)
        )

        self.words, word_ids = np.unique(hashes[is_indexed], return_inverse=True)
        postings, self.uses = np.unique(
            item_ids[is_indexed] * len(self.words) + word_ids, return_counts=True
        )
        self.items, self.entries = np.divmod(postings, max(len(self.words), 1))
        self.weights = self.uses * np.ceil(
            idf[hashes_to_term_ids(self.words[self.entries])] / WEIGHT_UNIT
        ).astype(np.int64)
        self.may_hold = np.zeros(FILTER_SLOTS, bool)
        self.may_hold[self.words & (FILTER_SLOTS - 1)] = True

    def pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all candidate (query passage, indexed passage) pairs, one tile at a time."""
        words = passages.words
        gap = self.reaches.max(initial=0)
        filter_hits = np.flatnonzero(
            self.may_hold.take(words.hashes & (FILTER_SLOTS - 1))
        )
        word_ids = np.searchsorted(self.words, words.hashes[filter_hits]).clip(
            max=len(self.words) - 1
        )
        is_hit = self.words[word_ids] == words.hashes[filter_hits]
        # Leave a gap between texts so that no match can cross a text boundary.
        positions = (
            filter_hits
            + gap * np.searchsorted(words.first_of_text, filter_hits, "right")
        )[is_hit]
        query_starts = (
            words.first_of_text[passages.text]
            + passages.starts
            + gap * (passages.text + 1)
        )
        key_stride = len(words.hashes) + gap * (len(words.per_text) + 2)

        positions = positions[np.argsort(word_ids[is_hit])]
        counts = np.bincount(word_ids[is_hit], minlength=len(self.words))
        offsets = np.cumsum(counts) - counts
        matched_postings = np.flatnonzero(counts[self.entries])
        sizes = counts[self.entries[matched_postings]]
        for tile in _iter_tiles(sizes, run_starts(self.items[matched_postings])):
            postings = np.repeat(matched_postings[tile], sizes[tile])
            keys = (
                self.items[postings] * key_stride
                + positions[
                    concat_ranges(
                        offsets[self.entries[matched_postings[tile]]], sizes[tile]
                    )
                ]
            )
            order = np.argsort(keys)
            item_ids, min_starts, max_starts = self._origins(
                keys[order], postings[order], key_stride
            )
            yield from self._placing(item_ids, min_starts, max_starts, query_starts)

    def _origins(
        self, keys: np.ndarray, postings: np.ndarray, key_stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranges of item start positions that meet a threshold, given hits sorted by item and position."""
        item_ids, padded_keys = self.items[postings], np.r_[keys, 2**62]

        def find_threshold_keys(
            increments: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            prefix_sums = np.cumsum(increments[postings])
            return padded_keys[
                np.searchsorted(
                    prefix_sums,
                    prefix_sums - increments[postings] + thresholds[item_ids],
                )
            ]

        excerpt_ends = find_threshold_keys(self.uses, self.least_words)
        excerpt_ends = np.minimum.accumulate(
            np.where(excerpt_ends - keys < 2 * PASSAGE_WORDS, excerpt_ends, 2**62)[::-1]
        )[::-1]
        match_ends = np.minimum(
            find_threshold_keys(self.weights, self.least_weights), excerpt_ends
        )
        # Each hit covers only the spans in which it is the first hit, so the ranges never overlap.
        min_starts = (
            np.maximum(match_ends - self.reaches[item_ids], np.r_[-(2**62), keys[:-1]])
            + 1
        )
        item_ids, min_starts, max_starts = (
            values[min_starts <= keys] for values in (item_ids, min_starts, keys)
        )
        run_offsets = np.flatnonzero(min_starts != np.r_[-(2**62), max_starts[:-1] + 1])
        shifts = (
            self.margins[item_ids[run_offsets]] - item_ids[run_offsets] * key_stride
        )
        return (
            item_ids[run_offsets],
            min_starts[run_offsets] + shifts,
            np.maximum.reduceat(max_starts, run_offsets) + shifts,
        )

    def _placing(
        self,
        item_ids: np.ndarray,
        min_starts: np.ndarray,
        max_starts: np.ndarray,
        query_starts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage pairs whose alignment puts the item's start position within its range."""
        counts = np.diff(self.passage_bounds)[item_ids]
        for ranges in _iter_tiles(counts, np.arange(len(counts))):
            passage_ids = concat_ranges(
                self.passage_bounds[item_ids[ranges]], counts[ranges]
            )
            low, high = (
                np.repeat(bound[ranges], counts[ranges]) + self.starts[passage_ids]
                for bound in (min_starts, max_starts)
            )
            offsets = np.searchsorted(query_starts, low)
            sizes = np.searchsorted(query_starts, high, "right") - offsets
            for tile in _iter_tiles(sizes, np.arange(len(sizes))):
                yield concat_ranges(offsets[tile], sizes[tile]), np.repeat(
                    passage_ids[tile], sizes[tile]
                )


def _select_indexed_words(
    passages: Passages,
    item_ids: np.ndarray,
    weights: np.ndarray,
    min_weights: np.ndarray,
    unindexed_limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words to index and each item's maximum number of unindexed words in any 32-word window."""
    bounds = passages.words.first_of_text
    sorted_weights = weights[np.lexsort((weights, item_ids))]
    prefix_sums = np.r_[0, np.cumsum(sorted_weights)]
    prefix_sums = prefix_sums[1:] - prefix_sums[bounds[item_ids]]
    window_ends = np.arange(len(item_ids)) + PASSAGE_WORDS
    is_indexed = np.zeros(len(item_ids), bool)
    is_pending = np.ones(len(min_weights), bool)
    for share in UNLISTED_SHARES:
        cutoffs = np.full(len(min_weights), np.inf)
        max_unindexed = np.zeros(len(min_weights), np.int64)
        np.minimum.at(
            cutoffs,
            item_ids,
            np.where(
                prefix_sums > share * min_weights[item_ids], sorted_weights, np.inf
            ),
        )
        is_indexed |= is_pending[item_ids] & (weights >= cutoffs[item_ids])
        unindexed_cumsum = np.r_[0, np.cumsum(~is_indexed)]
        np.maximum.at(
            max_unindexed,
            item_ids,
            unindexed_cumsum[np.minimum(window_ends, bounds[item_ids + 1])]
            - unindexed_cumsum[:-1],
        )
        is_pending = max_unindexed > unindexed_limit
    return is_indexed, max_unindexed


def _iter_tiles(sizes: np.ndarray, split_points: np.ndarray) -> Iterator[slice]:
    """Yield slices whose sizes sum to about ``TILE_POSTINGS``, splitting only at ``split_points``."""
    split_points = split_points[
        run_starts((np.cumsum(sizes) - sizes)[split_points] // TILE_POSTINGS)
    ]
    return (
        slice(start, stop)
        for start, stop in pairwise([*split_points.tolist(), len(sizes)])
    )
