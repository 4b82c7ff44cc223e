"""Job ad analytics: active periods, application volume, applicant overlap and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.functions.times import month_start
from vagalake.operators.graphs import bipartite_rank
from vagalake.operators.similarity import similar_sets
from vagalake.plans.dimensions import alias_date_dimension
from vagalake.plans.workspace import Workspace
from vagalake.sources.datasets import RAW_ACTIVE_JOBS
from vagalake.sources.tables import Sources


def job_liquidity(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate applications to active ads by month and organisation, and count the ads that received none.

    The median is exact. It keeps one counter per distinct application count, and n applications produce
    at most about sqrt(2n) distinct counts.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir)
    active_jobs = (
        workspace.read(RAW_ACTIVE_JOBS)
        .select(
            month_start(F.col("job_active_date")).alias("month_start"),
            "organisation",
            "vag_id",
        )
        .distinct()
    )
    apply_counts = (
        workspace.table("applies_src")
        .groupBy(month_start(F.col("apply_datetime")).alias("month_start"), "vag_id")
        .agg(F.count_distinct("apply_id").alias("received"))
    )
    num_applies = F.zeroifnull("received")
    return (
        active_jobs.join(apply_counts, ["month_start", "vag_id"], "left")
        .groupBy("month_start", "organisation")
        .agg(
            F.count("*").alias("live_jobs"),
            F.sum(num_applies).alias("applies"),
            F.count_if(num_applies == 0).alias("jobs_without_applies"),
            F.median(num_applies).alias("median_applies"),
            F.max(num_applies).alias("max_applies"),
        )
    )


def job_live_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the runs of consecutive snapshots in which each ad is listed. Days without a snapshot do not end a run.

    Uses gaps and islands: within a run, a day's descending rank among all snapshot days plus its ascending rank among
    the ad's days is constant. Each ad's window partition, like the broadcast day lookup, has at most one row per day.
    """
    sources = Sources(spark, source_dir)
    dates = alias_date_dimension(
        sources.dimension("dim_date"), "snapshot_date_key", "day"
    )
    listings = sources.table("active_jobs_src").join(dates, "snapshot_date_key")
    recency_rank = F.row_number().over(Window.orderBy(F.desc("day")))
    snapshot_days = listings.select("day").distinct().withColumn("age", recency_rank)
    ad_window = Window.partitionBy("vag_id")
    return (
        listings.select("vag_id", "day")
        .distinct()
        .join(F.broadcast(snapshot_days), "day")
        .withColumn("run", F.col("age") + F.row_number().over(ad_window.orderBy("day")))
        .groupBy("vag_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("listed_days"),
            (F.min("age") == 1).alias("still_live"),
        )
        .withColumn("spell_number", F.row_number().over(ad_window.orderBy("first_day")))
        .select(
            "vag_id",
            "spell_number",
            "first_day",
            "last_day",
            "listed_days",
            "still_live",
        )
    )


def similar_jobs_by_applicants(
    spark: SparkSession,
    source_dir: str,
    min_applicants: int = 5,
    min_similarity: float = 0.2,
) -> DataFrame:
    """All pairs of ads that draw largely the same applicants, as a yardstick for the similar-jobs channel."""
    applies = Sources(spark, source_dir).table("applies_src")
    pairs = similar_sets(applies, "vag_id", "usr_id", min_similarity, min_applicants)
    return pairs.toDF("vag_id", "other_vag_id", "shared_applicants", "similarity")


def job_interest_rank(
    spark: SparkSession, source_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank ads by PageRank on the bipartite applicant-ad graph, which down-weights high-volume applicants."""
    edges = (
        Sources(spark, source_dir)
        .table("applies_src")
        .select("vag_id", "usr_id")
        .dropna()
        .distinct()
    )
    return bipartite_rank(edges, "vag_id", "usr_id", iterations, damping).toDF(
        "vag_id", "applicants", "interest"
    )
