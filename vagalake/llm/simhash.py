"""SimHash near-duplicate detection, based on the Hamming distance between 64-bit document fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vagalake.llm.corpus import read_table
from vagalake.llm.pigeonhole import BITS, hamming_links, plan_partitions
from vagalake.llm.words import IS_SPACE, concat_ranges, terminated_bytes
from vagalake.llm.workers import per_text
from vagalake.operators.graphs import connected_components
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import first_per_key
from vagalake.session import write_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_CHUNK = 2**16
SPACE = ord(" ")
# Byte lookup table that lowercases A-Z and maps all whitespace to a space.
NORMALIZED_BYTES = np.where(IS_SPACE, SPACE, list(bytes(range(256)).lower())).astype(
    np.uint8
)
BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked and grouped into connected components.
    Fingerprints are deduplicated first, so exact duplicates are searched only once.

    A text shorter than the shingle size produces a single shingle. Null texts and texts with no words have fingerprint
    zero and are linked like any other. A bit set by exactly half the shingles is 0. Duplicate rows get the same result.
    Rows with a null id are linked too, but ``component_id`` is null only if every id in the component is null. Texts
    are never truncated, and empty input returns no rows.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    grouped = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = grouped.filter(F.col("member") == F.col("leader")).select("member")
    rows = docs.select(_member_key().alias("member"), F.struct("*").alias("row"))
    return first_per_key(
        rows.join(canonical_keys, "member", "left_semi"), ["member"], ["member"]
    ).select("row.*")


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as the bitwise majority of its word shingles' XXH64 hashes, including duplicates."""
    data, offsets = terminated_bytes(texts)
    data = NORMALIZED_BYTES.take(data)
    in_word = data != SPACE
    is_word_end = np.r_[False, in_word[:-1]] & ~in_word
    first_word = np.searchsorted(np.flatnonzero(is_word_end), offsets)
    # Collapse whitespace to one space after each word, so that each shingle is a contiguous slice.
    collapsed = data[in_word | is_word_end]
    word_starts = np.r_[0, np.flatnonzero(collapsed == SPACE) + 1]

    word_counts = np.diff(first_word)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(first_word[:-1], shingle_counts)
    content = collapsed.tobytes()
    votes = np.zeros((len(texts), BITS))
    for starts in np.split(
        shingle_starts,
        range(SHINGLES_PER_CHUNK, len(shingle_starts), SHINGLES_PER_CHUNK),
    ):
        text_idx = np.searchsorted(first_word, starts, "right") - 1
        stops = starts + np.minimum(word_counts[text_idx], shingle_words)
        slices = zip(word_starts[starts].tolist(), (word_starts[stops] - 1).tolist())
        hashes = np.array(
            [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in slices],
            "<u8",
        )
        votes += _count_set_bits(hashes, text_idx, len(texts))
    return pa.array(
        np.packbits(2 * votes > shingle_counts[:, None], bitorder="little").view("<i8")
    )


def _count_set_bits(hashes: np.ndarray, text_idx: np.ndarray, texts: int) -> np.ndarray:
    """Count how many of each text's hashes have each bit set, using one histogram per byte position."""
    byte_cols = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=texts * 256).reshape(-1, 256)
        for byte in byte_cols
    )
    return np.hstack([histogram @ BITS_OF_BYTE for histogram in histograms])


def _member_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {BITS - 1}."
        )
    fingerprint_fn = partial(fingerprint_texts, shingle_words=shingle_words)
    fingerprint = per_text(
        docs.sparkSession, fingerprint_fn, "long", F.col("text").cast("binary")
    )
    rows = docs.select(
        "doc_id", _member_key().alias("member"), fingerprint.alias("fingerprint")
    )
    rows = write_scratch(rows, "fingerprints")
    distinct = write_scratch(
        rows.select("fingerprint").distinct(), "distinct-fingerprints"
    )

    links = hamming_links(
        distinct, plan_partitions(distinct, max_distance), max_distance
    )
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    rows = lookup_join(rows, components, ["fingerprint"])
    rows = write_scratch(
        rows.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    return lookup_join(
        rows,
        rows.groupBy("component").agg(F.min("member").alias("leader")),
        ["component"],
    )
