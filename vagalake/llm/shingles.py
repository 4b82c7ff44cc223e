"""Vectorized computation of word shingle sets as 64-bit hashes.

Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size produces a single
shingle, and a text with no words produces none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from vagalake.llm.words import (
    HASH_BASE,
    HASH_MIXER,
    IS_SPACE,
    concat_ranges,
    terminated_bytes,
)

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Word hashing is vectorized over 8-byte chunks. The few words longer than this are hashed individually.
LONG_WORD_BYTES = 48
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    data, offsets = terminated_bytes(texts)
    word_bounds = np.flatnonzero(np.diff(IS_SPACE.take(data), prepend=True))
    word_hashes = _word_hashes(
        LOWER_CASE.take(data), word_bounds[0::2], word_bounds[1::2]
    )
    counts = np.diff(np.searchsorted(word_bounds[0::2], offsets))

    # Zero-pad each text's word hashes so that the first shingle of a short text covers exactly that text.
    padded_lengths = counts + shingle_words
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum() + shingle_words, np.uint64)
    padded[concat_ranges(starts, counts)] = word_hashes
    hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for step in range(shingle_words):
        hashes = hashes * np.uint64(HASH_BASE) + padded[step : step + len(hashes)]
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = _mix_bits(hashes[concat_ranges(starts, counts)]).view(np.int64)

    bounds = np.r_[0, np.cumsum(counts)]
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = np.r_[True, shingles[1:] != shingles[:-1], True][: len(shingles) + 1]
    is_new[bounds] = True
    unique_idx = np.flatnonzero(is_new[:-1])
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, bounds))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )
    lengths = ends - starts
    hashes = _mix_bits(
        _mix_bits(lengths.astype(np.uint64))
        ^ windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ windows[starts[pending] + offset]
            & LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    for word_idx in pending.tolist():
        hashes[word_idx] = xxh3_64_intdigest(data[starts[word_idx] : ends[word_idx]])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * HASH_MIXER
    values = (values ^ (values >> 29)) * np.uint64(HASH_BASE)
    return values ^ (values >> 32)
