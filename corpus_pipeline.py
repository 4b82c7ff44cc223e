"""Build training shards from a raw corpus: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Every stage
processes texts without truncation, preserves extra columns of any name, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vagalake.llm.corpus import read_table
from vagalake.llm.decontamination import drop_leaks
from vagalake.llm.domains import fit_domain_classifier
from vagalake.llm.mixing import (
    TARGETS,
    sample_mixture,
    fit_mixture,
    language_and_quality,
    profile_documents,
)
from vagalake.llm.sharding import SHARDS, assign_shards, with_shards
from vagalake.llm.simhash import drop_near_duplicates
from vagalake.llm.toxicity import drop_toxic, learn_toxicity, training_labels
from vagalake.session import ScratchSpace, sweeping_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents the toxicity grammar rejects. Null and empty texts are kept; duplicates get the same result."""
    return drop_toxic(docs, learn_toxicity(docs, training_labels(spark, source_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster.

    Null ids sort last. Duplicate rows collapse to one, and all null, empty and wordless texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    return drop_leaks(docs, read_table(spark, source_dir, "benchmark"))


def mixed_to_targets(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Sample documents so that each domain and source gets its target token share.

    A null source is treated as a separate source. Null and empty texts have no tokens but are still sampled.
    Duplicate rows are sampled together.
    """
    classifier = fit_domain_classifier(
        docs, language_and_quality(docs, read_table(spark, source_dir, "labels"))
    )
    return sample_mixture(
        docs, fit_mixture(profile_documents(docs, classifier), classifier, TARGETS)
    )


def in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot, in the format ``write_shards`` expects.

    Shards hold about 1 GiB of text, or less if needed to produce sixteen for parallel readers. Every row gets a unique
    slot, including null and duplicate rows. Input columns that collide with an added column get an ``_input`` suffix.
    """
    return with_shards(docs, assign_shards(docs, least_shards=SHARDS))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("mixing", mixed_to_targets),
    ("sharding", in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, the previous output and the stage's scratch tables are deleted.
    """
    docs = read_table(spark, source_dir, "documents")
    scratch = ScratchSpace()
    for name, stage in STAGES:
        with sweeping_scratch():
            previous, docs = docs, scratch.store(stage(spark, docs, source_dir), name)
        scratch.release(previous)
    return docs
