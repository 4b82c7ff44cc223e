"""Job topics learnt from term co-occurrence in candidate and employer searches.

A user who searches for ``enfermeiro`` often searches for ``farmácia``, but rarely ``soldador``. Topics are found by
spectral clustering of word stems, treating each searcher as a basket of stems. Each query is then assigned the topic
of its highest-confidence term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.analytics.demand import get_searches_with_query
from vagalake.functions.keywords import stem_keywords
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import top_per_key
from vagalake.operators.spectral import spectral_groups
from vagalake.plans.workspace import Workspace
from vagalake.reports.keywords import CVS, JOBS
from vagalake.session import materialize

# Stems with a lower affinity to their own topic, such as "auxiliar", are too generic to classify a query.
MIN_TOPIC_AFFINITY = 0.1

EXAMPLE_QUERIES = 5


def with_terms(queries_df: DataFrame) -> DataFrame:
    """Explode ``keywords_norm`` into one row per stemmed ``term``, skipping numbers and symbols."""
    terms = F.regexp_extract_all(
        stem_keywords(F.col("keywords_norm")), F.lit(r"(?<!\S)[a-z]\S+"), 0
    )
    return queries_df.withColumn("term", F.explode(terms))


def query_topics(searches_df: DataFrame, num_topics: int, seed: int) -> DataFrame:
    """Return each query's job and CV search counts and the ``topic`` of its highest-confidence term, if any."""
    search_counts_df = materialize(
        searches_df.groupBy("side", "searcher", "keywords_norm").count()
    )
    searcher_terms_df = with_terms(search_counts_df.dropna(subset=["searcher"])).select(
        F.xxhash64("side", "searcher"), "term"
    )
    term_topics_df = spectral_groups(
        searcher_terms_df.toDF("basket", "item"), num_topics, seed
    ).withColumnRenamed("item", "term")
    queries_df = search_counts_df.groupBy("keywords_norm").agg(
        F.sum(F.when(F.col("side") == JOBS.name, F.col("count")).otherwise(0)).alias(
            "job_searches"
        ),
        F.sum(F.when(F.col("side") == CVS.name, F.col("count")).otherwise(0)).alias(
            "cv_searches"
        ),
    )
    assignments_df = (
        lookup_join(
            with_terms(queries_df),
            term_topics_df.filter(F.col("loyalty") >= MIN_TOPIC_AFFINITY),
            ["term"],
            "inner",
        )
        .groupBy("keywords_norm")
        .agg(F.max_by("group", F.struct("certainty", "term")).alias("topic"))
    )
    return queries_df.join(assignments_df, "keywords_norm", "left")


def keyword_topics(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    num_topics: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return the search volume and most frequent queries for each topic.

    There are at most ``num_topics`` topics. Every search with a query is counted; unassigned ones have a null topic.
    """
    searches_df = get_searches_with_query(Workspace.open(spark, source_dir, lake_dir))
    volume = F.col("job_searches") + F.col("cv_searches")
    queries_df = materialize(query_topics(searches_df, num_topics, seed))
    top_queries_df = (
        top_per_key(
            queries_df,
            ["topic"],
            [volume.desc(), "keywords_norm"],
            EXAMPLE_QUERIES,
            "place",
        )
        .groupBy(F.col("topic").alias("described"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "keywords_norm")))[
                "keywords_norm"
            ].alias("top_queries")
        )
    )
    totals_df = queries_df.groupBy("topic").agg(
        F.count("*").alias("queries"),
        *(F.sum(name).alias(name) for name in ("job_searches", "cv_searches")),
    )
    return totals_df.join(
        top_queries_df, F.col("topic").eqNullSafe(F.col("described"))
    ).select(
        "topic",
        "top_queries",
        "queries",
        "job_searches",
        "cv_searches",
        (volume / F.sum(volume).over(Window.partitionBy())).alias("share"),
    )
