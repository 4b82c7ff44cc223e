"""Monthly candidate activity, aggregated across the lake's datasets and stored as one row per candidate and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days, Month
from vagalake.functions.times import date_to_partitions, month_start
from vagalake.functions.values import parse_canonical_id
from vagalake.operators.summaries import union_labelled
from vagalake.plans.subscriptions import get_plans_at_end_of_day
from vagalake.plans.workspace import Workspace
from vagalake.session import ScratchSpace
from vagalake.sources import datasets
from vagalake.sources.datasets import CANDIDATE_MONTHS, DAY_COLUMNS
from vagalake.sources.rewriting import rewrite_days

INPUT_DATASETS = {
    "searches": datasets.RAW_JOB_SEARCHES,
    "attempts": datasets.RAW_ATTEMPTS,
    "applies": datasets.RAW_APPLIES,
    "contacts": datasets.RAW_CONTACTS,
    "impressions": datasets.RAW_CV_SEARCHES,
}
# Candidate-initiated event types. Only these count towards active days.
CANDIDATE_ACTIONS = ("searches", "attempts", "applies")


def build_candidate_months(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Store each candidate's monthly searches, attempts, applications, search impressions, contacts and tier.

    All months are built unless ``months`` is given. Without ``lake_dir``, a new lake is loaded first.
    """
    return store_candidate_months(
        Workspace.open(spark, source_dir, lake_dir).stored(INPUT_DATASETS.values()),
        months,
    )


def store_candidate_months(
    workspace: Workspace, months: Sequence[Month] | None = None
) -> DataFrame:
    """Fully overwrite the given months in the lake table and return their stored rows. Other months are unchanged.

    The tier is as of the end of the month's last day, or null if no subscription was active then.
    """
    days = (
        ALL_DAYS
        if months is None
        else Days(tuple((month.first, month.last) for month in months))
    )
    first_day = F.col("month_start")
    lake = workspace.lake
    with ScratchSpace() as scratch:
        counts = scratch.store(
            aggregate_monthly_activity(workspace, days).withColumn(
                "plan_date", F.last_day(first_day)
            ),
            "months",
        )
        plans = get_plans_at_end_of_day(
            counts,
            workspace.table("subscription_history"),
            workspace.dimension("plan_history"),
            days,
        )
        monthly_df = counts.join(plans, ["usr_id", "plan_date"], "left").withColumns(
            date_to_partitions(first_day)
        )
        written_days = lake.load(
            CANDIDATE_MONTHS, lambda _: monthly_df, days, overwrite=True
        ).written
    rewrite_days(
        lake,
        CANDIDATE_MONTHS,
        lake.stored_days(CANDIDATE_MONTHS, days - written_days),
        lambda df: df.limit(0),
    )
    return lake.read(CANDIDATE_MONTHS, days).drop(*DAY_COLUMNS)


def aggregate_monthly_activity(workspace: Workspace, days: Days) -> DataFrame:
    """Count each candidate's events for the whole months in ``days``.

    Active days are tracked in a bitmask, which allows partial aggregation for high-volume users.
    """
    events = union_labelled(
        "kind",
        {
            event_type: _read_events(workspace, event_type, days)
            for event_type in INPUT_DATASETS
        },
    ).dropna(subset="usr_id")
    event_type = F.col("kind")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date"))
    return events.groupBy(
        "usr_id", month_start(F.col("date")).alias("month_start")
    ).agg(
        *(F.count_if(event_type == name).alias(name) for name in INPUT_DATASETS),
        F.count_distinct(F.when(event_type == "applies", F.col("other_id"))).alias(
            "jobs_applied"
        ),
        F.count_distinct(F.when(event_type == "contacts", F.col("other_id"))).alias(
            "employers"
        ),
        F.bit_count(
            F.bit_or(F.when(event_type.isin(*CANDIDATE_ACTIONS), day_bit).otherwise(0))
        ).alias("active_days"),
    )


def _read_events(workspace: Workspace, event_type: str, days: Days) -> DataFrame:
    """Read the events of one type that occurred in ``days``.

    A search may be stored in any partition, so its date filter relies on file statistics, not partition pruning.
    """
    dataset = INPUT_DATASETS[event_type]
    event_date = F.col(INPUT_DATASETS[event_type].date_column)
    events = workspace.read(
        dataset, days if dataset.filed_by_date else ALL_DAYS
    ).filter(days.covers(event_date))
    if event_type == "impressions":
        events = events.withColumn("entry", F.explode("usr_ids")).withColumn(
            "usr_id", parse_canonical_id(F.col("entry"))
        )
    other_id = {"applies": F.col("vag_id"), "contacts": F.col("emp_id")}.get(
        event_type, F.lit(None).cast("bigint")
    )
    return events.select("usr_id", event_date.alias("date"), other_id.alias("other_id"))
