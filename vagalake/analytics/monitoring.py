"""Monitoring for issues that distort the report: high-volume accounts, service incidents and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.functions.channels import SERVER_ERROR
from vagalake.functions.times import month_start, date_from_partitions
from vagalake.functions.values import is_true
from vagalake.operators.ordered import with_running_totals
from vagalake.operators.summaries import union_labelled
from vagalake.plans.workspace import Workspace
from vagalake.session import materialize
from vagalake.settings import BLOCKED_EMPLOYERS
from vagalake.sources.datasets import (
    RAW_CONTACTS,
    RAW_CV_SEARCHES,
    RAW_JOB_SEARCHES,
    RAW_SERVICE_HEALTH,
)


def employer_concentration(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
) -> DataFrame:
    """Rank all employers by monthly contacts, with their cumulative share, to identify accounts to block."""
    monthly_contacts = (
        Workspace.open(spark, source_dir, lake_dir)
        .read(RAW_CONTACTS)
        .filter(F.col("emp_id").isNotNull())
        .groupBy(month_start(F.col("contact_date")).alias("month_start"), "emp_id")
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("usr_id").alias("candidates"),
        )
        .withColumn("most_first", -F.col("contacts"))
    )
    measures = {"employers": F.lit(1), "contacts": F.col("contacts")}
    return with_running_totals(
        monthly_contacts, ["month_start"], ["most_first", "emp_id"], measures
    ).select(
        "month_start",
        "emp_id",
        "contacts",
        "candidates",
        F.col("running_employers").alias("place"),
        (F.col("contacts") / F.col("total_contacts")).alias("share"),
        (F.col("running_contacts") / F.col("total_contacts")).alias("running_share"),
        F.col("emp_id").isin(list(blocked_employers)).alias("blocked"),
    )


def service_incidents(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    baseline_days: int = 28,
    min_errors: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Compute daily server error rates per channel and flag those above ``factor`` times the trailing baseline."""
    hit_count = F.col("status_hit")
    daily_totals = (
        Workspace.open(spark, source_dir, lake_dir)
        .read(RAW_SERVICE_HEALTH)
        .groupBy("channel", "log_date")
        .agg(
            F.sum(hit_count).alias("hits"),
            F.sum(
                F.when(F.col("status_label") == SERVER_ERROR, hit_count).otherwise(0)
            ).alias("errors"),
        )
    )
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-baseline_days, -1)
    )
    hits, errors = F.col("hits"), F.col("errors")
    baseline_hits = F.sum(hits).over(baseline_window)
    baseline_errors = F.sum(errors).over(baseline_window)
    # Cross-multiply as decimals so that rounding and overflow cannot affect borderline comparisons.
    is_spike = errors.cast("decimal(19,0)") * baseline_hits > hits.cast(
        "decimal(19,0)"
    ) * (baseline_errors * factor)
    return daily_totals.select(
        "*",
        F.try_divide(errors, hits).alias("error_rate"),
        F.try_divide(baseline_errors, baseline_hits).alias("baseline_rate"),
        is_true((errors >= min_errors) & is_spike).alias("incident"),
    )


def automated_searchers(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    min_days: int = 14,
    min_hours: int = 16,
) -> DataFrame:
    """Detect likely bot accounts, which inflate monthly search volume and top queries.

    An account is flagged if its searches in a month cover at least ``min_days`` distinct days and ``min_hours``
    distinct hours of the day. ``share`` is its fraction of that month's job searches.
    """
    search_time = F.col("search_datetime")
    account_activity = materialize(
        Workspace.open(spark, source_dir, lake_dir)
        .read(RAW_JOB_SEARCHES)
        .filter(search_time.isNotNull())
        .groupBy(month_start(search_time).alias("month_start"), "usr_id")
        .agg(
            F.count("*").alias("searches"),
            _count_distinct_bitmask(F.dayofmonth(search_time)).alias("active_days"),
            _count_distinct_bitmask(F.hour(search_time)).alias("clock_hours"),
        )
    )
    monthly_totals = account_activity.groupBy("month_start").agg(
        F.sum("searches").alias("total")
    )
    is_bot = (
        F.col("usr_id").isNotNull()
        & (F.col("active_days") >= min_days)
        & (F.col("clock_hours") >= min_hours)
    )
    flagged_accounts = account_activity.filter(is_bot).join(
        monthly_totals, "month_start"
    )
    return flagged_accounts.withColumn(
        "share", F.col("searches") / F.col("total")
    ).drop("total")


def _count_distinct_bitmask(column: Column) -> Column:
    """Count distinct integers from 0 to 62. Unlike a distinct count, a bitmask is aggregated before the shuffle."""
    return F.bit_count(F.bit_or(F.pow(2, column).cast("bigint")))


def arrival_delays(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count rows per source by days from event to arrival, with the cumulative share that has arrived.

    Incremental loads skip stored days, so use this to choose a reload lookback that captures most late rows.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir)
    load_delay = F.date_diff(F.to_date("loaded_at"), F.to_date("apply_datetime")).alias(
        "delay_days"
    )
    partition_delay = F.date_diff(date_from_partitions(), "search_date").alias(
        "delay_days"
    )
    delays = {
        "applies": workspace.table("applies_src").select(load_delay),
        "job searches": workspace.read(RAW_JOB_SEARCHES).select(partition_delay),
        "cv searches": workspace.read(RAW_CV_SEARCHES).select(partition_delay),
    }
    by_source = Window.partitionBy("source")
    arrived_share = F.sum("row_count").over(by_source.orderBy("delay_days")) / F.sum(
        "row_count"
    ).over(by_source)
    return (
        union_labelled("source", delays)
        .dropna()
        .groupBy("source", "delay_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn("arrived_share", arrived_share)
    )
