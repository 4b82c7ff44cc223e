"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is looked up in an index of benchmark passages and compared with every viable candidate in the
latent space. When cosine similarity is high, the full item is verified against the surrounding words using the
longest common subsequence (LCS). If the wording differs substantially, the item's answer must also be present.
A long excerpt counts as a match regardless of how little of the item it covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import read_table
from vagalake.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    hashes_to_term_ids,
)
from vagalake.llm.passage_index import PassageIndex
from vagalake.llm.words import Words, concat_ranges, run_starts
from vagalake.llm.workers import per_text, sanitize_text
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import with_running_totals
from vagalake.session import ScratchSpace
from vagalake.sources.files import create_empty_df

# Approximate size of each benchmark block sent to the executors. Each block requires one scan of the corpus.
BLOCK_BYTES = 4 * 2**20
# Maximum number of passage pairs and of candidate item words that a task compares at once.
TILE_PAIRS, TILE_WORDS = 2**13, 2**19
CLOSING_WORDS = 4
MATCH_SCHEMA = "overlap double, cosine double, answer_found boolean, item_id long"
MATCH_ARROW_TYPE = pa.struct(
    {
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "answer_found": pa.bool_(),
        "item_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for retrieving candidates and verifying matches.

    A candidate must reach ``cosine``. A match must reach ``overlap``, or ``overlap_with_answer`` if the item's answer
    is also present.

    The cosine threshold applies to two full passages and is scaled down for items shorter than a passage. Overlap is
    the minimum of the fraction of the item's words in the LCS and the fraction of their IDF weight present in any
    order, so common words alone cannot produce a match. Items with fewer than ``words`` words require an exact,
    contiguous match.

    An excerpt matches regardless of overlap: ``excerpt_words`` out of about 32 consecutive item words must appear in
    order and close together in the text.

    Passage misalignment and projection noise push a match's cosine similarity below its overlap, so ``cosine``
    must stay well below ``overlap_with_answer``.
    """

    cosine: float = 0.2
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    words: int = 8
    excerpt_words: int = 24


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item and report the best match for each."""
    return find_leaks(
        *(read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best match's fields (null if unmatched) for each input row.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's last words.
    Matching ignores case and punctuation, and texts are never truncated. Texts and items that are null or contain no
    words never match, and an empty benchmark flags no documents. Ties are broken by the highest item ID.
    Matching depends only on the text, so IDs may be null or duplicated in either input.
    """
    doc_hashes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = lookup_join(
        doc_hashes,
        _find_leaked_texts(docs, benchmark, thresholds, block_bytes),
        ["text_hash"],
    )
    return joined.select(
        "doc_id", F.isnotnull("match").alias("contaminated"), "match.*"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated."""
    rows = docs.select(
        F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return rows.join(
        _find_leaked_texts(docs, benchmark, thresholds, block_bytes),
        "text_hash",
        "left_anti",
    ).select("row.*")


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs a row of the DP table into one integer."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(left):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(symbol_masks.get, right)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


class BenchmarkIndex:
    """Passage index and latent vectors for one block of benchmark items."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: MatchThresholds
    ) -> None:
        self.space = space
        self.thresholds = thresholds
        self.ids = items["item_id"].to_pylist()
        passages = Passages(items["text"].combine_chunks())
        answers = Words(items["answer"].combine_chunks())
        self.words = passages.words.hashes
        self.bounds = passages.words.first_of_text
        self.answers = answers.hashes
        self.answer_bounds = answers.first_of_text
        answer_lengths = np.maximum(np.diff(self.answer_bounds), CLOSING_WORDS)
        self.margins = PASSAGE_WORDS + np.diff(self.bounds) // 4 + answer_lengths
        min_overlap = min(thresholds.overlap_with_answer, 1)
        self.index = PassageIndex(
            passages, space.idf, self.margins, min_overlap, thresholds.excerpt_words
        )

        # The projection is lossy. Dividing by the squared norm of the projected vector makes the dot product an
        # estimate of the original vectors' cosine similarity, so a passage scores 1 against itself.
        vectors = space.project(passages)
        self.queries = vectors / np.maximum(
            (vectors * vectors).sum(axis=1, keepdims=True), 1e-12
        )
        fill_ratios = (
            np.minimum(
                passages.words.per_text[passages.text] - passages.starts, PASSAGE_WORDS
            )
            / PASSAGE_WORDS
        )
        self.least_cosines = (thresholds.cosine * np.sqrt(fill_ratios)).astype(
            np.float32
        )
        self.item_of = passages.text
        self.start_of = passages.starts

    def best_matches(self, texts: pa.Array) -> pa.Array:
        """Return the best verified match for each text, or null if there is none."""
        passages = Passages(texts)
        best = [None] * len(texts)
        for (text_idx, item_idx, start, stop), cosine in self.candidates(
            passages
        ).items():
            if result := self.verify(
                item_idx, passages.words.hashes[start:stop].tolist()
            ):
                match = (result[0], round(min(cosine, 1.0), 3), result[1], item_idx)
                best[text_idx] = max(best[text_idx] or match, match)
        return pa.array(
            [match and (*match[:-1], self.ids[match[-1]]) for match in best],
            MATCH_ARROW_TYPE,
        )

    def verify(self, item_idx: int, words: list[int]) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if ``words`` matches the item, otherwise ``None``."""
        item_hashes = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
        thresholds = self.thresholds
        item_words = item_hashes.tolist()
        weights = self.space.idf[hashes_to_term_ids(item_hashes)].tolist()
        explicit_answer = self.answers[
            self.answer_bounds[item_idx] : self.answer_bounds[item_idx + 1]
        ]
        answer = explicit_answer.tolist() or item_words[-CLOSING_WORDS:]
        if len(item_words) < thresholds.words:
            return (
                (1.0, _contains_phrase(words, answer))
                if item_words and _contains_phrase(words, item_words)
                else None
            )
        is_present = list(map(set(words).__contains__, item_words))
        idf_overlap = sum(compress(weights, is_present)) / sum(weights)
        has_excerpt = _contains_excerpt(
            item_words, is_present, words, thresholds.excerpt_words
        )
        if idf_overlap < thresholds.overlap_with_answer and not has_excerpt:
            return None
        lcs_length = common_subsequence_length(item_words, words)
        answer_found = _contains_phrase(words, answer)
        overlap = min(idf_overlap, lcs_length / len(item_words))
        meets_threshold = overlap >= (
            thresholds.overlap_with_answer if answer_found else thresholds.overlap
        )
        return (
            (overlap, answer_found)
            if has_excerpt or (meets_threshold and lcs_length >= thresholds.words)
            else None
        )

    def candidates(self, passages: Passages) -> dict[tuple[int, int, int, int], float]:
        """Return the maximum cosine similarity for each text, item and word span that could contain the item."""
        doc_indices, benchmark_indices, cosines = self._close_pairs(passages)
        texts = passages.text[doc_indices]
        items = self.item_of[benchmark_indices]
        text_bounds = passages.words.first_of_text
        lengths = np.diff(self.bounds)[items]
        margins = self.margins[items]
        aligned_starts = (
            text_bounds[texts]
            + passages.starts[doc_indices]
            - self.start_of[benchmark_indices]
        )
        starts = np.maximum(aligned_starts - margins, text_bounds[texts])
        spans = np.array(
            [
                texts,
                items,
                starts,
                np.minimum(aligned_starts + lengths + margins, text_bounds[texts + 1]),
            ]
        )

        candidates: dict[tuple[int, int, int, int], float] = {}
        keep_mask = self._share_enough_words(passages.words, *spans[1:])
        for span, cosine in zip(
            map(tuple, spans.T[keep_mask].tolist()), cosines[keep_mask].tolist()
        ):
            candidates[span] = max(candidates.get(span, 0.0), cosine)
        return candidates

    def _close_pairs(
        self, passages: Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and similarity of each document/benchmark passage pair that meets the cosine threshold."""
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))]
        for doc_indices, benchmark_indices in self.index.pairs(passages):
            unique_indices, inverse = np.unique(doc_indices, return_inverse=True)
            vectors = self.space.project(passages, unique_indices)
            for tile in (
                slice(start, start + TILE_PAIRS)
                for start in range(0, len(doc_indices), TILE_PAIRS)
            ):
                cosines = np.einsum(
                    "pr,pr->p",
                    vectors[inverse[tile]],
                    self.queries[benchmark_indices[tile]],
                )
                is_similar = cosines >= self.least_cosines[benchmark_indices[tile]]
                results.append(
                    (
                        doc_indices[tile][is_similar],
                        benchmark_indices[tile][is_similar],
                        cosines[is_similar],
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _share_enough_words(
        self, words: Words, items: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the word spans that contain enough of their item's terms to be passed to :meth:`verify`."""
        keep_mask = np.zeros(len(items), bool)
        lengths = np.diff(self.bounds)[items]
        key_stride = len(words.hashes) + 1
        postings = (
            np.r_[
                np.sort(
                    hashes_to_term_ids(words.hashes) * key_stride
                    + np.arange(key_stride - 1)
                ),
                2**62,
            ]
            if len(items)
            else None
        )
        for lo, hi in pairwise(
            [*run_starts(np.cumsum(lengths) // TILE_WORDS).tolist(), len(items)]
        ):
            sizes = lengths[lo:hi]
            terms = hashes_to_term_ids(
                self.words[concat_ranges(self.bounds[items[lo:hi]], sizes)]
            )
            next_postings = postings[
                np.searchsorted(
                    postings, terms * key_stride + np.repeat(starts[lo:hi], sizes)
                )
            ]
            is_present = next_postings < terms * key_stride + np.repeat(
                stops[lo:hi], sizes
            )
            weights = self.space.idf[terms]
            offsets = np.cumsum(sizes) - sizes
            prefix_counts = np.r_[0, np.cumsum(is_present)]
            idf_overlap = np.add.reduceat(
                weights * is_present, offsets
            ) / np.add.reduceat(weights, offsets)
            window_counts = (
                prefix_counts.take(np.arange(len(terms)) + PASSAGE_WORDS, mode="clip")
                - prefix_counts[:-1]
            )
            may_have_excerpt = (
                np.maximum.reduceat(window_counts, offsets)
                >= self.thresholds.excerpt_words
            )
            keep_mask[lo:hi] = may_have_excerpt | (
                idf_overlap >= self.thresholds.overlap_with_answer - 1e-4
            )
        return keep_mask


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _contains_excerpt(
    item_words: list[int], is_present: list[bool], words: list[int], min_words: int
) -> bool:
    """Check whether a one-passage item window and a two-passage text window have an LCS of at least ``min_words``.

    ``is_present`` flags the item words that occur anywhere in ``words``, which prunes most windows early.
    """
    if sum(is_present) < min_words:
        return False
    for start in compress(range(len(item_words)), is_present):
        excerpt = item_words[start : start + PASSAGE_WORDS]
        if (
            sum(is_present[start : start + PASSAGE_WORDS]) >= min_words
            and common_subsequence_length(excerpt, words) >= min_words
        ):
            windows = (
                words[i : i + 2 * PASSAGE_WORDS] for i in range(0, len(words), STRIDE)
            )
            if any(
                common_subsequence_length(excerpt, window) >= min_words
                for window in windows
            ):
                return True
    return False


def _find_leaked_texts(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds, block_bytes: int
) -> DataFrame:
    """Return the ``text_hash`` and best ``match`` of each contaminated text, loading one benchmark block at a time."""
    space = fit_latent_space(docs, benchmark)
    spark = docs.sparkSession
    leaks = create_empty_df(spark, f"text_hash long, match struct<{MATCH_SCHEMA}>")
    scratch = ScratchSpace()
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        match = per_text(
            spark,
            BenchmarkIndex(items, space, thresholds).best_matches,
            MATCH_SCHEMA,
            sanitize_text(),
        )
        block_matches = docs.select(
            F.xxhash64("text").alias("text_hash"),
            F.explode(F.array_compact(F.array(match))),
        )
        best_matches = (
            leaks.union(block_matches)
            .groupBy("text_hash")
            .agg(F.max("match").alias("match"))
        )
        prev_leaks = leaks
        leaks = scratch.store(best_matches, "leaks")
        scratch.release(prev_leaks)
    return leaks


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length("answer") + 1
    with_totals = with_running_totals(
        items.withColumn("all", F.lit(0)), ["all"], items.columns, {"bytes": item_bytes}
    )
    with ScratchSpace() as scratch:
        items = scratch.store(
            with_totals.select(*items.columns, "running_bytes"), "benchmark"
        )
        for block_idx in range(
            math.ceil((items.agg(F.max("running_bytes")).first()[0] or 0) / block_bytes)
        ):
            block = items.filter(
                F.ceil(F.col("running_bytes") / block_bytes) == block_idx + 1
            ).toArrow()
            if len(block):
                yield block.sort_by("running_bytes")
