"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

A passage is a 32-word sliding window with 50% overlap. Words are hashed to a fixed number of terms, so the model size
is independent of the corpus. The SVD uses the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure
with Randomness", 2011: the matrix stays distributed, and each partition returns only its partial products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.llm.words import Words, concat_ranges, raw_bytes
from vagalake.llm.workers import (
    per_text,
    sum_over_batches,
    text_blocks,
    to_matrix,
    sanitize_text,
)
from vagalake.session import ScratchSpace

NUM_TERMS = 2**15
# Zero-weight term used to pad a text's last passage.
PADDING_TERM = NUM_TERMS
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERM_DTYPE = np.dtype("<u2")
HALF_PASSAGE_BYTES = STRIDE * TERM_DTYPE.itemsize
SVD_RANK = 128
OVERSAMPLING = 8
# Target range of passages per fit task. Each task returns a full sketch, so the minimum is used only if cores allow.
LEAST_TASK_PASSAGES = 50_000
TASK_PASSAGES = 2_000_000
# Vectors per tile, sized to fit in one core's CPU cache.
TILE_VECTORS = 2**9
LINE_USES = 8
PRODUCT_HALVES = 12_000
SEED = 7


class PassageTerms:
    """Passages for a block of texts, each with its source text index (``text``) and word offset (``starts``).

    ``halves`` has one row of term IDs per half passage. ``half_bounds`` holds each text's starting row offset.
    """

    def __init__(self, halves: np.ndarray, half_bounds: np.ndarray) -> None:
        self.halves = halves
        self.half_bounds = half_bounds
        counts = np.maximum(np.diff(half_bounds) - 1, 0)
        self.first_halves = concat_ranges(half_bounds[:-1], counts)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.starts = (self.first_halves - half_bounds[self.text]) * STRIDE

    @cached_property
    def terms(self) -> np.ndarray:
        """One sorted row of term IDs per passage, including duplicates."""
        terms = self.halves[self.first_halves[:, None] + [0, 1]].reshape(
            -1, PASSAGE_WORDS
        )
        terms.sort(axis=1)
        return terms


class Passages(PassageTerms):
    """Passage terms with their source ``words``. ``slots`` maps each word to its index in the flattened ``halves``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        bounds = np.r_[
            0,
            np.cumsum(
                np.where(
                    words.per_text > 0, np.maximum(-(-words.per_text // STRIDE), 2), 0
                )
            ),
        ]
        halves = np.full((bounds[-1], STRIDE), PADDING_TERM, np.int32)
        self.slots = concat_ranges(bounds[:-1] * STRIDE, words.per_text)
        halves.ravel()[self.slots] = hashes_to_term_ids(words.hashes)
        super().__init__(halves, bounds)


class SparseRows(NamedTuple):
    """Sparse matrix rows stored as half passages, so a half shared by two rows is multiplied only once.

    ``terms`` and ``values`` have one row per half. A matrix row is the sum of halves ``i`` and ``i + 1``, multiplied
    by ``scales[i]``. The scale is 0 for halves that do not start a row, such as the last one.
    """

    terms: np.ndarray
    values: np.ndarray
    scales: np.ndarray


class LatentSpace:
    """Each term's passage-level IDF and its IDF-weighted latent vector.

    Vectors are serialised in half precision and accumulated in single precision.
    """

    def __init__(self, idf: np.ndarray, vectors: np.ndarray) -> None:
        self.idf = idf
        self.vectors = vectors.astype(np.float32)

    def __reduce__(self) -> tuple:
        return LatentSpace, (self.idf, self.vectors.astype(np.float16))

    def project(
        self, passages: Passages, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Project the selected passages' L2-normalised TF-IDF vectors into the space, summing shared halves once."""
        half_indices, inverse = np.unique(
            passages.first_halves[selection, None] + [0, 1], return_inverse=True
        )
        half_sums = _row_sums(self.vectors, passages.halves[half_indices])
        inverse = inverse.reshape(-1, 2)
        return (half_sums[inverse[:, 0]] + half_sums[inverse[:, 1]]) / _tfidf_norms(
            passages.terms[selection], self.idf
        )[:, None]


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes & (NUM_TERMS - 1)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int = SVD_RANK, iterations: int = 1
) -> LatentSpace:
    """Fit a latent space on the ``text`` column of both DataFrames, for matching queries against documents.

    The IDF and SVD use all passages from both inputs. Texts are read once and their term IDs are kept in scratch
    storage. The matrix is many times larger, so it is recomputed on each pass. The documents' total weight is capped
    at that of the queries, so the corpus cannot dominate the features that distinguish queries. Components stronger
    than a single passage are scaled down to that level, so a shared language or its stop words do not make two
    passages similar.
    """
    halves = per_text(
        docs.sparkSession, _pack_half_passages, "binary", sanitize_text()
    ).alias("halves")
    with ScratchSpace() as scratch:
        return _fit_latent_space(
            *(scratch.store(df.select(halves), "terms") for df in (docs, queries)),
            rank,
            iterations,
        )


def _fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int, iterations: int
) -> LatentSpace:
    doc_freqs, query_freqs = (
        sum_over_batches(df, _passage_frequencies, (NUM_TERMS + 1,))
        for df in (docs, queries)
    )
    n_doc_passages = doc_freqs[PADDING_TERM]
    n_query_passages = query_freqs[PADDING_TERM]
    idf = np.log(
        (n_doc_passages + n_query_passages + 1) / (doc_freqs + query_freqs + 0.5)
    ).astype(np.float32)
    idf[PADDING_TERM] = 0

    doc_weight = math.sqrt(min(n_query_passages / max(n_doc_passages, 1), 1))
    texts = docs.withColumn("weight", F.lit(doc_weight)).unionByName(
        queries.withColumn("weight", F.lit(1.0))
    )
    texts = texts.coalesce(_num_fit_tasks(docs, n_doc_passages + n_query_passages))
    singular_values, components = randomised_svd(
        texts, rank, iterations, partial(_iter_tfidf_rows, idf)
    )
    components /= np.maximum(singular_values, 1)
    components *= idf[:, None]
    return LatentSpace(idf, components.astype(np.float16))


def randomised_svd(
    matrix: DataFrame,
    rank: int,
    iterations: int,
    row_factory: Callable[[pa.RecordBatch], Iterable[SparseRows]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading singular values and right singular vectors of a sparse matrix (``terms``, ``values``).

    Each iteration multiplies a basis by the matrix and its transpose in one pass. A final pass computes the small Gram
    matrix whose eigenvectors rotate the basis onto the singular vectors. If ``row_factory`` is given, tasks use it to
    build the sparse rows from input batches with a different schema.
    """
    width, basis, row_factory = (
        rank + OVERSAMPLING,
        None,
        row_factory or _iter_explicit_rows,
    )

    def make_batch_fn(
        product_fn: Callable[..., np.ndarray],
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        lazy_basis = _Basis(width, basis)
        return lambda batch: product_fn(lazy_basis.vectors, row_factory(batch))

    for _ in range(iterations):
        basis = _orthonormalise(
            sum_over_batches(
                matrix,
                make_batch_fn(_multiply_transpose),
                (NUM_TERMS + 1, width),
                "float",
            )
        )
    values, rotation = _principal_axes(
        sum_over_batches(matrix, make_batch_fn(_gram_matrix), (width, width))
    )
    return values[:rank].astype(np.float32), basis.astype(np.float32) @ rotation[
        :, :rank
    ].astype(np.float32)


class _Basis:
    """Basis vectors for one pass, built once per task. If ``sent`` is None, all tasks use the same random basis."""

    def __init__(self, width: int, driver_basis: np.ndarray | None) -> None:
        self.width, self.sent = width, driver_basis

    @cached_property
    def vectors(self) -> np.ndarray:
        if self.sent is None:
            return np.random.default_rng(SEED).standard_normal(
                (NUM_TERMS + 1, self.width), np.float32
            )
        return self.sent.astype(np.float32, order="C")


def _num_fit_tasks(docs: DataFrame, n_passages: float) -> int:
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_passages / LEAST_TASK_PASSAGES),
    )
    return max(parallelism, math.ceil(n_passages / TASK_PASSAGES), 1)


def _orthonormalise(sketch: np.ndarray) -> np.ndarray:
    """Orthonormalise the sketch's columns, zeroing dependent ones. Returns float16 for transfer to executors."""
    norms, rotation = _principal_axes(
        sum(chunk.T.astype(float) @ chunk for chunk in np.array_split(sketch, 16))
    )
    scales = np.divide(1, norms, np.zeros_like(norms), where=norms > 1e-4 * norms[0])
    return (sketch @ (rotation * scales).astype(np.float32)).astype(np.float16)


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.sqrt(eigenvalues.clip(0))[::-1], eigenvectors[:, ::-1]


def _pack_half_passages(texts: pa.Array) -> pa.Array:
    """Serialise the term IDs of each text's half passages into a single binary value."""
    passages = Passages(texts)
    buffers = (
        (passages.half_bounds * HALF_PASSAGE_BYTES).astype(np.int32),
        passages.halves.astype(TERM_DTYPE).ravel(),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _iter_passage_blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, PassageTerms]]:
    for block in text_blocks(batch["halves"]):
        data, offsets = raw_bytes(batch["halves"][block])
        yield block, PassageTerms(
            data.view(TERM_DTYPE).astype(np.int32).reshape(-1, STRIDE),
            offsets // HALF_PASSAGE_BYTES,
        )


def _passage_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Count the passages containing each term, storing the total passage count at index ``PADDING_TERM``."""
    counts, total = np.zeros(NUM_TERMS + 1), 0
    for _, passages in _iter_passage_blocks(batch):
        counts += np.bincount(
            passages.terms[np.diff(passages.terms, prepend=-1) != 0],
            minlength=NUM_TERMS + 1,
        )
        total += len(passages.terms)
    counts[PADDING_TERM] = total
    return counts


def _tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF L2 norms. A term's n occurrences scale its squared IDF by 1, 3, 5, ..., which sum to n squared."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    prior_counts = positions - np.maximum.accumulate(
        (np.diff(terms, prepend=np.int32(-1)) != 0) * positions, axis=1
    )
    return np.sqrt(
        np.einsum(
            "pt,pt->p",
            (idf * idf).take(terms),
            (2 * prior_counts + 1).astype(np.float32),
        )
    )


def _row_sums(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    total = np.zeros((len(terms), vectors.shape[1]), np.float32)
    for column in terms.T:
        total += vectors.take(column, axis=0)
    return total


def _iter_explicit_rows(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    terms, values = (
        to_matrix(batch[name], PASSAGE_WORDS).reshape(-1, STRIDE)
        for name in ("terms", "values")
    )
    yield SparseRows(terms, values, np.tile(np.float32([1, 0]), len(batch)))


def _iter_tfidf_rows(idf: np.ndarray, batch: pa.RecordBatch) -> Iterator[SparseRows]:
    blocks: list[SparseRows] = []
    for block, passages in _iter_passage_blocks(batch):
        scales = np.zeros(len(passages.halves), np.float32)
        weights = batch["weight"][block].to_numpy()
        scales[passages.first_halves] = weights[passages.text] / _tfidf_norms(
            passages.terms, idf
        )
        blocks.append(SparseRows(passages.halves, idf.take(passages.halves), scales))
        if (
            block.stop == len(batch)
            or sum(len(rows.terms) for rows in blocks) >= PRODUCT_HALVES
        ):
            yield SparseRows(*map(np.concatenate, zip(*blocks)))
            blocks = []


def _weighted_sums(
    vectors: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of the vectors indexed by each row of ``rows``."""
    sums = np.empty((len(rows), 1, vectors.shape[1]), np.float32)
    step = TILE_VECTORS // rows.shape[1]
    for tile in (slice(start, start + step) for start in range(0, len(rows), step)):
        np.matmul(weights[tile, None], vectors.take(rows[tile], axis=0), out=sums[tile])
    return sums[:, 0]


def _multiply(vectors: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Multiply ``rows`` by ``vectors``, returning one row per half passage, with zeros where no matrix row starts."""
    sums = _weighted_sums(vectors, rows.terms, rows.values)
    sums[:-1] += sums[1:]
    sums *= rows.scales[:, None]
    return sums


def _multiply_transpose(
    vectors: np.ndarray, blocks: Iterable[SparseRows]
) -> np.ndarray:
    result = np.zeros_like(vectors)
    for rows in blocks:
        products = _multiply(vectors, rows)
        products *= rows.scales[:, None]
        products[1:] += products[:-1]
        _add_by_term(result, rows.terms, rows.values, products)
    return result


def _add_by_term(
    result: np.ndarray, terms: np.ndarray, values: np.ndarray, sums: np.ndarray
) -> None:
    """Accumulate each term's weighted contributions into ``result`` by tree reduction with fan-in ``LINE_USES``."""
    order = np.argsort(terms.ravel().astype(np.uint16), kind="stable")
    rows = order // STRIDE
    weights = values.ravel()[order]
    counts = np.bincount(terms.ravel())
    terms = np.flatnonzero(counts)
    counts = counts[counts > 0]
    while len(terms):
        n_groups = -(-counts // LINE_USES)
        slots = concat_ranges((np.cumsum(n_groups) - n_groups) * LINE_USES, counts)
        group_rows, group_weights = (
            np.zeros((n_groups.sum(), LINE_USES), dtype)
            for dtype in (np.intp, np.float32)
        )
        group_rows.ravel()[slots], group_weights.ravel()[slots] = rows, weights
        sums = _weighted_sums(sums, group_rows, group_weights)
        is_done = n_groups == 1
        result[terms[is_done]] += sums[np.repeat(is_done, n_groups)]
        rows = np.flatnonzero(np.repeat(~is_done, n_groups))
        weights = 1
        terms = terms[~is_done]
        counts = n_groups[~is_done]


def _gram_matrix(vectors: np.ndarray, blocks: Iterable[SparseRows]) -> np.ndarray:
    products = (_multiply(vectors, rows).astype(float) for rows in blocks)
    return sum(product.T @ product for product in products)
