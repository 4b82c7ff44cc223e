"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)
MIN_HASH_POWERS = 2**20


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``n`` texts and their ``n + 1`` offsets. Nulls are treated as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`raw_bytes`, but append a newline to each text so that words never span two texts."""
    return raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class Words:
    """The lowercase word tokens of a block of texts, split on whitespace and punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = terminated_bytes(pc.utf8_lower(texts))
        word_mask = IS_WORD_BYTE.take(self.data)
        # U+0080 to U+00BF and U+2000 to U+2FFF contain the non-ASCII spaces, quotes, dashes and symbols.
        for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(num_bytes)
            ] = False
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first_of_text = np.searchsorted(self.starts, self.offsets)
        self.per_text = np.diff(self.first_of_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the polynomial hash of each byte span from the difference of two prefix sums."""
        prefix_sums, inverse_powers = self._prefix_sums
        hashes = (
            prefix_sums.take(ends) - prefix_sums.take(starts)
        ) * inverse_powers.take(starts)
        hashes = (hashes ^ (hashes >> 31)) * HASH_MIXER
        return (hashes ^ (hashes >> 29)).view(np.int64)

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _hash_powers(max(MIN_HASH_POWERS, len(self.data)))
        prefix_sums = np.zeros(len(self.data) + 1, np.uint64)
        np.multiply(self.data, powers[: len(self.data)], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the hashes that :class:`Words` assigns to these words in any text."""
    return Words(pa.array([" ".join(words)])).hashes


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    ]
