"""Detect license notices using MinHash LSH candidates verified by shingle containment, entirely in Spark SQL.

Texts and templates are tokenized into lowercase alphanumeric words and split into three-word shingles. A version
number is a single token, with any trailing ".0" removed. Overlapping text windows are joined to template windows on
their band keys. Only the words around each collision are shuffled, and the exact containment of the template's
shingles is computed on that span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import read_table
from vagalake.llm.expressions import map_sliding_windows, bind_once
from vagalake.llm.license_templates import TEMPLATES
from vagalake.operators.joins import lookup_join

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
# The templates and their bands are broadcast to every executor: at most about 6 index rows per character.
MAX_TEMPLATE_CHARACTERS = 500_000
# Span boundaries are aligned to a grid, so the collisions for one notice deduplicate to a few candidate spans.
GRID_WORDS = 8
WORD = r"([\p{L}\p{N}]++(?:\.(?<=\d\.)(?!0\b)\d++)*+)(?:\.(?<=\d\.)0\b)?"
# Matches shingles that distinguish a notice from a mention, one GNU license from another, or one version from another.
DISTINCTIVE_PATTERN = r"^(?:under|gnu) | \d[\d.]*$"


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``window`` shingles per window, ``rows`` MinHashes per band, and a ``miss_chance`` bound.

    The number of bands is chosen to keep the false negative probability below ``miss_chance``. Adjacent text windows
    overlap by one shingle, and template windows start at every shingle. A text containing a one-shingle template, or
    any two consecutive shingles of a longer one, therefore has a window with a Jaccard similarity of at least
    ``1 / window`` to some template window. Every verified match meets this bound.
    """

    window: int = 4
    rows: int = 1
    miss_chance: float = 1e-4

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.window**-self.rows))
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keyed(self, tokenized_df: DataFrame, stride: int) -> DataFrame:
        """Explode each row's ``words`` into one row per window and band, adding ``start`` and the band ``key``."""
        hashes = bind_once(
            F.col("words"),
            lambda words: map_sliding_windows(words, SHINGLE_WORDS, _hash_words),
        )
        shingles = F.col("shingles")
        last_index = F.size("shingles") - 1
        last_start = F.greatest(last_index - self.window + stride, F.lit(0))
        window = [
            shingles[F.least(F.col("start") + offset, last_index)]
            for offset in range(self.window)
        ]
        seeds = [F.xxhash64("band", F.lit(row)) for row in range(self.rows)]
        minhashes = [
            F.least(*(F.xxhash64(shingle.bitwiseXOR(seed)) for shingle in window))
            for seed in seeds
        ]
        return (
            tokenized_df.withColumn("shingles", hashes)
            .withColumn(
                "start",
                F.explode(
                    F.when(
                        last_index >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
                    )
                ),
            )
            .withColumn("band", F.explode(F.lit(list(range(self.bands)))))
            .select(*tokenized_df.columns, "start", F.xxhash64(*minhashes).alias("key"))
        )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licenses, with the containment and word offsets of the best match."""
    best_notice = F.get("notices", 0)
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_licenses"),
        F.array_join(F.sort_array("notices.license"), ",").alias("licenses"),
        *(
            best_notice[field].alias(field)
            for field in ("license", "containment", "first_word", "end_word")
        ),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    banding: Banding = Banding(),
) -> DataFrame:
    """Match (license, text) templates and return ``doc_id`` and ``notices``, best first, for each input row.

    A notice is a span not much longer than the template that contains at least ``min_containment`` of its shingles,
    including all that match ``DISTINCTIVE_PATTERN``, so a version with no template is not mistaken for another. Each
    license is reported once, with its best match's ``merit`` (matched minus missing shingles), ``containment``,
    ``first_word`` and ``end_word``. A match is dropped if it overlaps one with higher merit, such as the license
    version that the text actually names; ties are kept.

    Texts are never truncated. A text that is null or has fewer than three words has no notices, and such a
    template matches nothing. Duplicate rows get the same result, rows with a null or duplicate id are matched
    independently, and empty input returns no rows.
    """
    if (
        not 0
        < sum(len(template_text) for _, template_text in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters; scan for more in parts."
        )
    templates_df = _tokenize_templates(docs.sparkSession, templates)
    band_index = (
        banding.keyed(templates_df.select("template", "words"), stride=1)
        .groupBy("key", "template", F.size("words").alias("length"))
        .agg(
            F.min("start").alias("least_offset"),
            F.max("start").alias("greatest_offset"),
        )
    )
    tokenized_df = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row"),
        _tokenize(F.col("text")).alias("words"),
    )
    collisions = banding.keyed(tokenized_df.drop("doc_id"), banding.window - 1).join(
        F.broadcast(band_index), "key"
    )

    shingles_df = templates_df.select(
        "template",
        "license",
        F.array_distinct(_shingles(F.col("words"))).alias("wanted"),
    )
    shingles_df = shingles_df.withColumn(
        "telling",
        F.filter("wanted", lambda shingle: shingle.rlike(DISTINCTIVE_PATTERN)),
    )
    matches = _candidate_spans(collisions).join(F.broadcast(shingles_df), "template")
    matches = matches.select(
        "row", F.explode(_verify_containment(min_containment)).alias("notice")
    )
    best_matches = matches.groupBy("row", "notice.license").agg(
        F.max("notice").alias("notice")
    )
    notices_df = best_matches.groupBy("row").agg(
        bind_once(F.collect_list("notice"), _select_best_notices).alias("notices")
    )
    return lookup_join(tokenized_df, notices_df, ["row"]).select(
        "doc_id", F.coalesce("notices", F.array()).alias("notices")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)


def _hash_words(words: list[Column], _at: Column) -> Column:
    return F.xxhash64(*words)


def _shingles(words: Column) -> Column:
    return bind_once(
        words,
        lambda tokens: map_sliding_windows(
            tokens, SHINGLE_WORDS, lambda ngram, _: F.concat_ws(" ", *ngram)
        ),
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = (F.lit(list(values)) for values in zip(*templates))
    template_id = F.col("id").cast("int")
    return spark.range(len(templates), numPartitions=1).select(
        template_id.alias("template"),
        licenses[template_id].alias("license"),
        _tokenize(texts[template_id]).alias("words"),
    )


def _candidate_spans(collisions: DataFrame) -> DataFrame:
    """Return the distinct spans that may contain a colliding template, padded by a quarter of its length per side."""
    padding = F.col("length") / 4 + GRID_WORDS / 2
    start = (
        F.floor(
            F.greatest(F.col("start") - F.col("greatest_offset") - padding, F.lit(0))
            / GRID_WORDS
        )
        * GRID_WORDS
    )
    end = (
        F.ceil(
            (F.col("start") - F.col("least_offset") + F.col("length") + padding)
            / GRID_WORDS
        )
        * GRID_WORDS
    )
    span_text = F.concat_ws(
        " ", F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
    )
    return collisions.select(
        "row", "template", start.alias("first"), span_text.alias("stretch")
    ).distinct()


def _verify_containment(min_containment: float) -> Column:
    """Return the span's match in an array, empty if containment is too low or a distinctive shingle is missing."""

    def build_notice(shingles: Column, matched: Column) -> Column:
        def word_offset(shingle: Column) -> Column:
            return F.col("first") + F.array_position(shingles, shingle) - 1

        return F.struct(
            (2 * F.size(matched) - F.size("wanted")).alias("merit"),
            (F.size(matched) / F.size("wanted")).alias("containment"),
            F.col("license").alias("license"),
            word_offset(F.get(matched, 0)).alias("first_word"),
            (word_offset(F.get(matched, F.size(matched) - 1)) + SHINGLE_WORDS).alias(
                "end_word"
            ),
        )

    def match_template(shingles: Column) -> Column:
        def require_distinctive_shingles(matched: Column) -> Column:
            return F.when(
                F.size(F.array_except("telling", matched)) == 0,
                build_notice(shingles, matched),
            )

        return bind_once(
            F.array_intersect(shingles, "wanted"), require_distinctive_shingles
        )

    notice = bind_once(_shingles(F.split("stretch", " ")), match_template)
    return F.filter(
        F.array(notice), lambda candidate: candidate.containment >= min_containment
    )


def _select_best_notices(notices: Column) -> Column:
    def is_suppressed(notice: Column) -> Column:
        def overlaps_with_higher_merit(other: Column) -> Column:
            overlaps = (other.first_word < notice.end_word) & (
                notice.first_word < other.end_word
            )
            return overlaps & (other.merit > notice.merit)

        return F.exists(notices, overlaps_with_higher_merit)

    return F.sort_array(
        F.filter(notices, lambda notice: ~is_suppressed(notice)), asc=False
    )
