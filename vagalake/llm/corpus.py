"""Helpers for reading the corpus tables and sampling them deterministically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.operators.ordered import first_per_key

HASH_RESOLUTION = 2**52


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) or ``benchmark``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform_hash(salt: str, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The result is deterministic, so it is stable across task retries."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), *columns), F.lit(HASH_RESOLUTION))
        / HASH_RESOLUTION
    )


def document_uniform_hash(salt: str) -> Column:
    """Apply :func:`uniform_hash` to both ID and text, so documents with null or duplicate IDs do not all collide."""
    return uniform_hash(salt, "doc_id", "text")


def sample_texts(docs: DataFrame, salt: str, fraction: float) -> DataFrame:
    """Sample the ``text`` of roughly ``fraction`` of the documents, deduplicating rows to avoid skewing the sample."""
    return (
        docs.select("doc_id", "text")
        .filter(document_uniform_hash(salt) < fraction)
        .distinct()
        .select("text")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the label for up to ``max_rows`` labelled documents, sampled by ID hash.

    Null IDs and labels are dropped. Duplicate IDs keep the maximum label and the first text in sort order.
    """
    deduped_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        uniform_hash("labelled", "doc_id"), "doc_id"
    ).limit(max_rows)
    return first_per_key(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
    )
