"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections.abc import Callable, Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka ro mi tu sen dal vor pli gu bes nor qua zi lum fet".split()
VOCABULARY = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row member bucket score verdict match found rate copies shard slot size point words key rank kept".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_df(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n", "en", None, 3),
    (4, generate_text(4, 80), "en", "web", 500),
    (4, generate_text(4, 80), "en", "web", 500),
    (5, generate_text(4, 80), None, "books", 500),
    (None, generate_text(6, 80), "de", "web", None),
    (-7, generate_text(7, 60_000), "de", "books", 500_000),
    (8, "Größe 😀 İstanbul \u00a0 日本語 \x00", "fr", "web", 24),
    (9, "z" * 70_000, "fr", "web", 70_000),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty and very long texts, duplicates and column name collisions."""
    return create_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
EDGE_CASE_EMBEDDINGS = [
    (1, [1.0, 0.5, 0.0], 0),
    (2, [1.0, 0.0, 0.25], 0),
    (2, [1.0, 0.0, 0.25], 0),
    (3, [0.5, 0.25], 1),
    (None, [0.5, 0.5, 0.5], 1),
    (4, [0.5, 0.0, -1.0], None),
    (5, [], 1),
    (6, [0.5, 0.25, 0.0], 1),
    (7, None, 1),
    (8, [0.5, None, 0.5], 1),
    (9, [math.nan, 0.5, 0.5], 0),
    (10, [0.5, -math.inf, 0.5], 1),
]


def create_edge_case_embeddings(spark: SparkSession) -> DataFrame:
    """Create embeddings with nulls in every column, short and invalid vectors, ties, a duplicate and column name collisions."""
    conflicting_columns = [
        *CONFLICTING_COLUMNS,
        "whitened",
        "block",
        "signs",
        "all",
        "anchor_id",
        "place",
    ]
    return create_df(spark, EDGE_CASE_EMBEDDINGS, EMBEDDINGS_SCHEMA).withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )


def read_table_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def measure_peak_memory(function: Callable[[], object]) -> int:
    """Return the peak bytes allocated by Python and NumPy while ``function`` runs."""
    tracemalloc.start()
    try:
        function()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
