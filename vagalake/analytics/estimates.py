"""Approximate metrics from mergeable sketches, where an exact result would require a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.analytics.applications import TOTAL_LABEL, with_report_channel
from vagalake.analytics.demand import get_searches_with_query
from vagalake.days import Days, Month
from vagalake.functions.times import date_to_partitions, month_start
from vagalake.plans.dimensions import get_origin_channels
from vagalake.plans.workspace import Workspace
from vagalake.settings import REPORT_MONTH, REPORT_WINDOW
from vagalake.sources.datasets import DAY_SCHEMA, ENRICHED_APPLIES, Dataset

APPLICANT_SKETCHES = Dataset(
    layer="summary",
    name="applicants",
    date_column="apply_date",
    measure="sketches",
    schema=f"channel string, apply_date date, source_rows bigint, sketch binary, {DAY_SCHEMA}",
)

# Theta sketches of 2**13 hashes are exact below that many users and have a standard error of 1.1% above it.
# Unlike HyperLogLog, their estimate does not depend on the order in which rows and sketches are merged.
SKETCH_LG_CONFIG_K = 13

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
MAX_TRACKED_QUERIES = 10_000
MERGE_FAN_OUT = 256

SCORE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
RANK_ACCURACY = 2000


def build_daily_applicant_sketches(
    applies_src: DataFrame, dim_origin: DataFrame
) -> DataFrame:
    """Build a Theta sketch of applicants per day and channel, plus a daily sketch across all channels."""
    applies = applies_src.dropna(subset=["usr_id", "apply_datetime"])
    return (
        with_report_channel(
            applies.join(get_origin_channels(dim_origin), "origin_id", "left")
        )
        .withColumn("channel", F.explode(F.array("channel", F.lit(TOTAL_LABEL))))
        .groupBy("channel", F.to_date("apply_datetime").alias("apply_date"))
        .agg(
            F.count("*").alias("source_rows"),
            F.theta_sketch_agg("usr_id", SKETCH_LG_CONFIG_K).alias("sketch"),
        )
        .withColumns(date_to_partitions(F.col("apply_date")))
    )


def estimate_rolling_applicants(
    sketches: DataFrame, end_dates: Days, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate distinct applicants in trailing windows of ``window_sizes`` days, using only the daily sketches.

    Each channel has one sketch per day, which is shuffled once regardless of how many windows include it.
    """

    def rolling_metrics(window_days: int) -> Column:
        window = (
            Window.partitionBy("channel")
            .orderBy(F.unix_date("end_date"))
            .rangeBetween(1 - window_days, 0)
        )
        return F.struct(
            F.lit(window_days).alias("window_days"),
            F.sum("source_rows").over(window).alias("source_rows"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", SKETCH_LG_CONFIG_K).over(window)
            ).alias("applicants"),
        )

    date_spine = (
        sketches.select("channel")
        .distinct()
        .withColumn("end_date", F.explode(end_dates.as_array()))
    )
    return (
        sketches.withColumnRenamed("apply_date", "end_date")
        .join(date_spine, ["channel", "end_date"], "full")
        .select(
            "channel",
            "end_date",
            F.array(*map(rolling_metrics, window_sizes)).alias("spans"),
        )
        .filter(end_dates.covers(F.col("end_date")))
        .select("channel", "end_date", F.inline("spans"))
        .filter(F.col("source_rows") > 0)
    )


def estimate_frequent_queries(searches: DataFrame, min_share: float) -> DataFrame:
    """Estimate which queries make up at least ``min_share`` of each side's searches, without shuffling the long tail.

    Sketches are merged in two stages so that no single task receives a sketch from every input partition.
    """
    return (
        searches.withColumn("shard", F.spark_partition_id() % MERGE_FAN_OUT)
        .groupBy("side", "shard")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(keywords_norm, {MAX_TRACKED_QUERIES}) AS sketch"
            ),
            F.count("*").alias("n"),
        )
        .groupBy("side")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_QUERIES}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .select(
            "side",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_QUERIES})")),
            "total",
        )
        .toDF("side", "keywords_norm", "searches", "total_searches")
        .filter(F.col("searches") >= min_share * F.col("total_searches"))
    )


def approx_active_applicants(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    window_sizes: Sequence[int] = (1, 7, 28),
    overwrite: bool = False,
) -> DataFrame:
    """Estimate rolling distinct applicants per channel, reading the source only for days with no stored sketch."""
    workspace = Workspace.open(spark, source_dir, lake_dir).stored()
    end_dates = month.window(*REPORT_WINDOW)
    required_days = end_dates.widened(before=max(window_sizes) - 1)

    def build_sketches(days: Days) -> DataFrame:
        applies = workspace.sources.timed("applies_src", "apply_datetime", days)
        return build_daily_applicant_sketches(
            applies, workspace.dimension("dim_origin")
        )

    workspace.lake.load(APPLICANT_SKETCHES, build_sketches, required_days, overwrite)
    return estimate_rolling_applicants(
        workspace.lake.read(APPLICANT_SKETCHES, required_days), end_dates, window_sizes
    )


def approx_frequent_keywords(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    min_share: float = 0.0045,
) -> DataFrame:
    """Estimate all-time frequent queries. The default returns all with a share of 0.5% or more and none below 0.4%."""
    return estimate_frequent_queries(
        get_searches_with_query(Workspace.open(spark, source_dir, lake_dir)), min_share
    )


def approx_score_quantiles(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate match score quantiles per channel and month, to detect drift underlying the qualified share."""
    quantiles = F.percentile_approx(
        "score", list(SCORE_QUANTILES.values()), RANK_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(SCORE_QUANTILES)
    ]
    return (
        with_report_channel(
            Workspace.open(spark, source_dir, lake_dir).read(ENRICHED_APPLIES)
        )
        .filter(F.col("score").isNotNull())
        .groupBy("channel", month_start(F.col("apply_date")).alias("month_start"))
        .agg(F.count("*").alias("scored"), *quantile_columns)
    )
