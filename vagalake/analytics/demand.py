"""Search analytics: query reformulations, keyword trends and gaps between supply and demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.json_text import parse_top_level_values
from vagalake.functions.keywords import normalize_keywords
from vagalake.functions.values import case_when, growth
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import with_previous
from vagalake.operators.summaries import union_labelled
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import EARLIER_PERIOD
from vagalake.reports.keywords import CVS, JOBS, RECENT_PERIOD
from vagalake.session import materialize
from vagalake.settings import REPORT_MONTH, SESSION_GAP


def with_normalized_query(searches: DataFrame) -> DataFrame:
    """Add ``keywords_norm`` and drop searches whose normalized query is null or empty."""
    return searches.withColumn(
        "keywords_norm", normalize_keywords(F.col("keywords"))
    ).filter("keywords_norm != ''")


def get_eligible_searches(workspace: Workspace) -> DataFrame:
    """Union organic job searches with all CV searches, adding ``side`` and ``searcher`` columns."""
    organic = (
        workspace.read(JOBS.raw)
        .filter(F.col("is_pja") == 0)
        .withColumn("num_cvs", F.lit(None))
    )
    searches_by_side = {
        product.name: df.select(
            F.col(product.searcher).alias("searcher"), "keywords", "filters", "num_cvs"
        )
        for product, df in ((JOBS, organic), (CVS, workspace.read(CVS.raw)))
    }
    return union_labelled("side", searches_by_side)


def get_searches_with_query(workspace: Workspace) -> DataFrame:
    """Return the eligible searches that have a non-empty normalized query."""
    return with_normalized_query(get_eligible_searches(workspace))


def keyword_reformulations(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count transitions from one query to a different one within ``gap``, as a basis for related searches."""
    searches = (
        Workspace.open(spark, source_dir, lake_dir)
        .read(JOBS.raw)
        .dropna(subset=["usr_id", "search_datetime"])
    )
    order_cols = ["search_datetime", "keywords_norm"]
    queries = with_normalized_query(searches).select("usr_id", *order_cols).distinct()
    transitions = materialize(
        with_previous(
            queries, ["usr_id"], order_cols, F.struct(*order_cols), "previous"
        )
        .filter(
            F.col("search_datetime") <= F.col("previous.search_datetime") + F.lit(gap)
        )
        .filter(F.col("keywords_norm") != F.col("previous.keywords_norm"))
        .groupBy(
            F.col("previous.keywords_norm").alias("from_query"),
            F.col("keywords_norm").alias("to_query"),
        )
        .agg(F.count("*").alias("steps"), F.count_distinct("usr_id").alias("users"))
    )
    totals = transitions.groupBy("from_query").agg(F.sum("steps").alias("leaving"))
    shares = lookup_join(transitions, totals, ["from_query"]).withColumn(
        "share", F.col("steps") / F.col("leaving")
    )
    return shares.drop("leaving")


def keyword_trends(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Compare each job query's search count and rank this quarter with the same quarter a year earlier."""
    periods = {"now": RECENT_PERIOD, "before": EARLIER_PERIOD}
    agg_exprs = (
        F.sum(F.when(F.col("period") == period, F.col("searches")).otherwise(0)).alias(
            f"searches_{name}"
        )
        for name, period in periods.items()
    )
    summary = JOBS.summary(Workspace.open(spark, source_dir, lake_dir), month)
    stems = materialize(
        summary.filter(F.col("keywords_stem") != "")
        .groupBy("keywords_stem")
        .agg(*agg_exprs)
    )

    ranked = stems
    for name in periods:
        ranked = lookup_join(
            ranked,
            _rank_search_counts(stems, f"searches_{name}", f"place_{name}"),
            [f"searches_{name}"],
        )
    current = F.col("searches_now")
    previous = F.col("searches_before")
    trends = [
        (previous == 0, "new"),
        (current == 0, "gone"),
        (current > previous, "up"),
        (current < previous, "down"),
    ]
    return ranked.withColumns(
        {"growth": growth(current, previous), "trend": case_when(trends, "flat")}
    )


def _rank_search_counts(stems: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Return the rank of each positive search count. Sorts only the few distinct counts rather than all stems."""
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = stems.filter(F.col(count_col) > 0).groupBy(count_col).count()
    return histogram.select(
        count_col,
        (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).alias(rank_col),
    )


def keyword_supply_demand(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare candidate and recruiter search volume for each query, and count zero-result CV searches."""
    is_job_search = F.col("side") == JOBS.name
    is_cv_search = F.col("side") == CVS.name
    has_searcher = F.col("searcher").isNotNull()
    return (
        get_searches_with_query(Workspace.open(spark, source_dir, lake_dir))
        .groupBy("keywords_norm", "side", "searcher")
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("num_cvs") == 0).alias("fruitless"),
        )
        .groupBy("keywords_norm")
        .agg(
            F.sum(F.when(is_job_search, F.col("searches")).otherwise(0)).alias(
                "job_searches"
            ),
            F.count_if(is_job_search & has_searcher).alias("candidates"),
            F.sum(F.when(is_cv_search, F.col("searches")).otherwise(0)).alias(
                "cv_searches"
            ),
            F.count_if(is_cv_search & has_searcher).alias("employers"),
            F.sum("fruitless").alias("empty_cv_searches"),
        )
        .withColumn("candidates_per_employer", F.try_divide("candidates", "employers"))
    )


def filter_value_demand(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count searches, distinct searchers and zero-result CV searches for each search filter value.

    Filters change over time, so the output is in long format and includes filters that no dataset schema declares
    yet. A search that selects several values of a filter is counted once for each value.
    """
    selected = F.col("chosen")
    values = F.coalesce(
        F.when(selected.startswith("["), F.from_json(selected, "array<string>")),
        F.array(selected),
    )
    return (
        get_eligible_searches(Workspace.open(spark, source_dir, lake_dir))
        .select(
            "*",
            F.explode(parse_top_level_values(F.col("filters"))).alias(
                "filter_key", "chosen"
            ),
        )
        .withColumn(
            "filter_value", F.explode(F.array_distinct(F.array_compact(values)))
        )
        .groupBy("side", "filter_key", "filter_value")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("searcher").alias("searchers"),
            F.count_if(F.col("num_cvs") == 0).alias("empty_searches"),
        )
    )
