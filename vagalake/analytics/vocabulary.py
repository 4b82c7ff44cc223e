"""Job and CV search vocabulary: queries with their normalized forms, stems, tags and spelling variants.

Searches are first aggregated by exact query text, so each distinct text is processed only once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.keywords import (
    classification_tags,
    keyword_tokens,
    normalize_keywords,
    normalize_strictly,
    stem_keywords,
)
from vagalake.functions.stemmer import Stemmer, stem_words
from vagalake.operators.graphs import connected_components
from vagalake.operators.joins import lookup_join
from vagalake.operators.similarity import one_edit_links
from vagalake.plans.workspace import Workspace
from vagalake.session import materialize
from vagalake.sources.datasets import RAW_CV_SEARCHES, RAW_JOB_SEARCHES

# In shorter queries, a single edit produces a different word; longer queries are pasted text rather than typos.
VARIANT_LENGTH_RANGE = (6, 60)


def count_raw_queries(workspace: Workspace) -> DataFrame:
    """Count job and CV searches per distinct non-null ``keywords`` value."""
    df = (
        workspace.read(RAW_JOB_SEARCHES)
        .select("keywords")
        .union(workspace.read(RAW_CV_SEARCHES).select("keywords"))
    )
    return df.dropna().groupBy("keywords").agg(F.count("*").alias("searches"))


def count_normalized_queries(workspace: Workspace) -> DataFrame:
    """Count job and CV searches per ``keywords_norm`` value."""
    normalized = count_raw_queries(workspace).withColumn(
        "keywords_norm", normalize_keywords(F.col("keywords"))
    )
    return normalized.groupBy("keywords_norm").agg(F.sum("searches").alias("searches"))


def group_variants(queries: DataFrame) -> DataFrame:
    """Group distinct queries into connected components at edit distance 1, with the most searched as canonical."""
    queries = materialize(queries)
    query = F.col("keywords_norm")
    edges = one_edit_links(
        queries.filter(F.length(query).between(*VARIANT_LENGTH_RANGE)), "keywords_norm"
    )
    components = connected_components(edges).withColumnRenamed("node", "keywords_norm")
    members = materialize(
        queries.join(components, "keywords_norm", "left").withColumn(
            "component", F.coalesce("component", query)
        )
    )
    groups = members.groupBy("component").agg(
        F.min_by(query, F.struct(-F.col("searches"), query)).alias("canonical"),
        F.count("*").alias("group_size"),
        F.sum("searches").alias("group_searches"),
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def keywords_normalize(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each raw query with its case-normalized form, stripped of accents, stop words and some punctuation."""
    queries = count_raw_queries(Workspace.open(spark, source_dir, lake_dir))
    return queries.select(
        "keywords",
        normalize_keywords(F.col("keywords")).alias("keywords_norm"),
        "searches",
    )


def keywords_stemming(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each normalized query with the stem shared by its plural and gender variants."""
    query = F.col("keywords_norm")
    return count_normalized_queries(Workspace.open(spark, source_dir, lake_dir)).select(
        query,
        F.size(keyword_tokens(query)).alias("token_count"),
        stem_keywords(query).alias("keywords_stem"),
        "searches",
    )


def keywords_strict(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    stop_words: Iterable[str] | None = None,
    stemmer: Stemmer = stem_words,
) -> DataFrame:
    """Return each raw query with its strictly normalized form and that form's stem. Defaults are for Portuguese."""
    return (
        count_raw_queries(Workspace.open(spark, source_dir, lake_dir))
        .withColumn("strict_norm", normalize_strictly(F.col("keywords"), stop_words))
        .select(
            "keywords",
            "strict_norm",
            stemmer(F.col("strict_norm")).alias("strict_stem"),
            "searches",
        )
    )


def query_tags(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count job searches per query classification and extract each classification's tag pattern."""
    classification = F.col("query_classification")
    return (
        Workspace.open(spark, source_dir, lake_dir)
        .read(RAW_JOB_SEARCHES)
        .filter(classification.isNotNull())
        .groupBy(classification)
        .agg(F.count("*").alias("searches"))
        .select(
            classification,
            classification_tags(classification).alias("query_classification_tags"),
            "searches",
        )
    )


def keyword_variant_groups(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group typos and near-duplicate queries under their most searched spelling, so top query counts are not split."""
    queries = count_normalized_queries(Workspace.open(spark, source_dir, lake_dir))
    return group_variants(queries.filter(F.col("keywords_norm") != ""))
