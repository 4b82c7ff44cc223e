"""Search analytics: sessions, application conversion by result rank, and contact rates by CV standout level."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.times import month_start, time_bucket
from vagalake.functions.values import parse_canonical_id
from vagalake.operators.intervals import join_sessions, merge_sessions
from vagalake.operators.joins import with_followed_flag
from vagalake.plans.merge import CANDIDATE_JOB_KEYS, SEARCH_LOOKBACK, impressions
from vagalake.plans.requests import STANDOUT_LEVELS
from vagalake.plans.workspace import Workspace
from vagalake.session import materialize
from vagalake.settings import SESSION_GAP
from vagalake.sources.datasets import RAW_CV_SEARCHES, RAW_JOB_SEARCHES, RAW_STANDOUT

# Maximum time after a CV impression during which a contact is attributed to it.
EXPOSURE_ATTRIBUTION_WINDOW = timedelta(days=7)

# Assumed number of applicants on a recruiter's first page.
FIRST_PAGE_SIZE = 10


def search_sessions(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each candidate's job searches and count applications during a session or within ``gap`` after it.

    A crawler's very long session is counted like any other, without shuffling all its searches to a single task.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir)
    ts = F.col("search_datetime")
    search_buckets = materialize(
        workspace.read(RAW_JOB_SEARCHES)
        .dropna(subset=["usr_id", "search_datetime"])
        .groupBy("usr_id", "keywords", time_bucket(ts, gap).alias("slot"))
        .agg(
            F.min(ts).alias("session_start"),
            F.max(ts).alias("session_end"),
            F.count("*").alias("searches"),
        )
    )
    search_events = search_buckets.select(
        "usr_id", F.col("session_start").alias("at"), "keywords", "searches"
    )
    apply_events = workspace.table("applies_src").select(
        "usr_id", F.col("apply_datetime").alias("at"), "apply_id"
    )
    events = search_events.unionByName(apply_events, allowMissingColumns=True)
    return (
        join_sessions(
            events,
            merge_sessions(search_buckets, ["usr_id"], gap),
            ["usr_id"],
            "at",
            gap,
        )
        .groupBy("usr_id", "session_start", "session_end")
        .agg(
            F.sum("searches").alias("searches"),
            F.count_distinct("keywords").alias("queries"),
            F.count_distinct("apply_id").alias("applies"),
        )
    )


def search_rank_conversion(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the 24-hour impression-to-application conversion rate for each search result rank."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    flagged_impressions = with_followed_flag(
        impressions(workspace.read(RAW_JOB_SEARCHES)),
        workspace.table("applies_src"),
        CANDIDATE_JOB_KEYS,
        event_time="search_datetime",
        outcome_time="apply_datetime",
        within=SEARCH_LOOKBACK,
        name="applied",
    )
    return (
        flagged_impressions.groupBy("is_pja", "result_rank")
        .agg(
            F.count("*").alias("impressions"), F.count_if("applied").alias("converted")
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("impressions"))
    )


def cv_search_exposure(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute monthly CV impressions, mean result rank and contact rate for each standout level."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    cv_impressions = (
        workspace.read(RAW_CV_SEARCHES)
        .dropna(subset=["emp_id", "search_datetime"])
        .select(
            "emp_id",
            "search_datetime",
            F.posexplode(F.arrays_zip("usr_ids", "usr_standout_level_ids")),
        )
        .select(
            "emp_id",
            "search_datetime",
            (F.col("pos") + 1).alias("place"),
            F.col("col.usr_ids").alias("candidate"),
            parse_canonical_id(F.col("col.usr_ids")).alias("usr_id"),
            F.col("col.usr_standout_level_ids").alias("standout_level"),
        )
        .filter(F.col("candidate").isNotNull())
    )
    flagged_impressions = with_followed_flag(
        cv_impressions,
        workspace.table("contacts_src"),
        ["emp_id", "usr_id"],
        event_time="search_datetime",
        outcome_time="contact_ts",
        within=EXPOSURE_ATTRIBUTION_WINDOW,
        name="reached",
    )
    return (
        flagged_impressions.groupBy(
            month_start(F.col("search_datetime")).alias("month_start"), "standout_level"
        )
        .agg(
            F.count("*").alias("impressions"),
            F.count_distinct("candidate").alias("candidates"),
            F.avg("place").alias("mean_place"),
            F.count_if("reached").alias("contacted"),
        )
        .withColumn("contact_rate", F.col("contacted") / F.col("impressions"))
    )


def standout_gain(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each standout level's quoted gain in applicant rank over the non-paying rank, by month.

    These ranks are quoted by the rank service; see :func:`cv_search_exposure` for each level's observed results.
    """
    raw_ranks = Workspace.open(spark, source_dir, lake_dir).read(RAW_STANDOUT)
    ranks = raw_ranks.select(
        month_start(F.col("standout_date")).alias("month_start"),
        F.col("non_paying_position").try_cast("bigint").alias("free_place"),
        *(
            F.col(f"position_{level}").try_cast("bigint").alias(level)
            for level in STANDOUT_LEVELS
        ),
    )
    free_rank = F.col("free_place")
    rank = F.col("place")
    return (
        ranks.unpivot(
            ["month_start", "free_place"],
            list(STANDOUT_LEVELS),
            "standout_level",
            "place",
        )
        .dropna()
        .groupBy("month_start", "standout_level")
        .agg(
            F.count("*").alias("rankings"),
            F.avg(rank).alias("mean_place"),
            F.avg(free_rank - rank).alias("mean_places_gained"),
            F.count_if((free_rank > FIRST_PAGE_SIZE) & (rank <= FIRST_PAGE_SIZE)).alias(
                "lifted_to_first_page"
            ),
        )
    )
