"""Application analytics: rollups, growth and its drivers, the conversion funnel, time to contact and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.tiers import QUALIFIED_SCORE_THRESHOLD
from vagalake.functions.times import hours_between, month_start
from vagalake.functions.values import (
    count_distinct_with_null,
    growth,
    coalesce_undefined,
)
from vagalake.operators.joins import with_first_after
from vagalake.operators.ordered import exact_quantiles, first_per_key
from vagalake.plans.merge import CANDIDATE_JOB_KEYS
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import WORKING_DAY, build_calendar_table
from vagalake.settings import REPORT_MONTH, REPORT_WINDOW
from vagalake.sources.datasets import ENRICHED_APPLIES, ENRICHED_ATTEMPTS, RAW_CONTACTS

TOTAL_LABEL = "Total"
SHARE_BREAKDOWNS = ("subscription", "apply_device_channel", "origin_id")


def with_report_channel(df: DataFrame) -> DataFrame:
    """Add ``channel``: the report channel, with a default label for unknown origins."""
    return df.withColumn("channel", coalesce_undefined(F.col("report_channel")))


def applies_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count monthly applications, distinct applicants and jobs by channel and tier, with subtotals and totals.

    Distinct counts are not additive, so each grouping set is computed from the application rows.
    """
    applies = with_report_channel(
        Workspace.open(spark, source_dir, lake_dir).read(ENRICHED_APPLIES)
    )
    grouping_sets = [["channel", "subscription"], ["channel"], ["subscription"], []]
    return (
        applies.withColumn("month_start", month_start(F.col("apply_date")))
        .groupingSets(
            [["month_start", *cols] for cols in grouping_sets],
            "month_start",
            "channel",
            "subscription",
        )
        .agg(
            F.count("*").alias("applies"),
            count_distinct_with_null(F.col("usr_id")).alias("ids"),
            F.count_distinct("vag_id").alias("jobs"),
            F.count_if(F.col("score") >= QUALIFIED_SCORE_THRESHOLD).alias("qualified"),
        )
        .fillna(TOTAL_LABEL, ["channel", "subscription"])
    )


def channel_growth(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Compute applications, MoM and YoY growth, and applications per working day for each channel and report month."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    months_back = REPORT_WINDOW[0]
    monthly_counts = (
        with_report_channel(workspace.read(ENRICHED_APPLIES))
        .groupBy("channel", month_start(F.col("apply_date")).alias("month_start"))
        .count()
        .groupBy("channel")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "count"))).alias(
                "per_month"
            )
        )
    )
    working_days = (
        build_calendar_table(
            workspace.dimension("dim_date"), month, months_back, years_back=0
        )
        .groupBy(month_start(F.col("cal_date")).alias("month_start"))
        .agg(
            F.count_if(F.col("day_type") == WORKING_DAY)
            .cast("int")
            .alias("working_days")
        )
    )
    current_count, prev_month_count, prev_year_count = (
        F.zeroifnull(F.col("per_month")[F.add_months("month_start", -offset)])
        for offset in (0, 1, 12)
    )
    report_months = F.explode(
        F.lit([report_month.first for report_month in month.trailing(months_back)])
    )
    return (
        monthly_counts.withColumn("month_start", report_months)
        .join(working_days, "month_start")
        .select(
            "channel",
            "month_start",
            current_count.alias("applies"),
            prev_month_count.alias("previous_month"),
            prev_year_count.alias("previous_year"),
            growth(current_count, prev_month_count).alias("mom_growth"),
            growth(current_count, prev_year_count).alias("yoy_growth"),
            "working_days",
            F.try_divide(current_count, "working_days").alias("per_working_day"),
        )
    )


def apply_funnel(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the conversion funnel from first attempt to application to contact for candidate-job pairs.

    Pairs are grouped by the month and channel of their first attempt.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir)
    attempts = with_report_channel(workspace.read(ENRICHED_ATTEMPTS)).dropna(
        subset=CANDIDATE_JOB_KEYS
    )
    first_attempts = first_per_key(
        attempts,
        CANDIDATE_JOB_KEYS,
        ["apply_attempt_datetime", "attempt_id", "channel"],
    )
    attempts_with_apply = with_first_after(
        first_attempts.select(*CANDIDATE_JOB_KEYS, "apply_attempt_datetime", "channel"),
        workspace.table("applies_src"),
        CANDIDATE_JOB_KEYS,
        anchor_time="apply_attempt_datetime",
        event_time="apply_datetime",
    )
    last_contacts = (
        workspace.read(RAW_CONTACTS)
        .groupBy(*CANDIDATE_JOB_KEYS)
        .agg(F.max("contact_date").alias("last_contact"))
    )
    return (
        attempts_with_apply.join(last_contacts, CANDIDATE_JOB_KEYS, "left")
        .groupBy(
            month_start(F.col("apply_attempt_datetime")).alias("month_start"), "channel"
        )
        .agg(
            F.count("*").alias("attempted"),
            F.count("apply_datetime").alias("applied"),
            F.count_if(F.col("last_contact") >= F.to_date("apply_datetime")).alias(
                "contacted"
            ),
        )
        .withColumn("apply_rate", F.try_divide("applied", "attempted"))
        .withColumn("contact_rate", F.try_divide("contacted", "applied"))
    )


def time_to_first_contact(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count first applications to a job that lead to a contact, with the exact median and p90 hours to contact."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    group_cols = ["channel", "subscription"]
    applies = with_report_channel(workspace.read(ENRICHED_APPLIES)).dropna(
        subset=CANDIDATE_JOB_KEYS
    )
    first_applies = first_per_key(
        applies, CANDIDATE_JOB_KEYS, ["apply_datetime", "apply_id", *group_cols]
    )
    applies_with_contact = with_first_after(
        first_applies.select(*CANDIDATE_JOB_KEYS, "apply_datetime", *group_cols),
        workspace.table("contacts_src"),
        CANDIDATE_JOB_KEYS,
        anchor_time="apply_datetime",
        event_time="contact_ts",
    )
    wait_times = applies_with_contact.withColumn(
        "hours", hours_between(F.col("apply_datetime"), F.col("contact_ts"))
    )
    quantiles = exact_quantiles(
        wait_times, group_cols, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return quantiles.withColumnsRenamed({"rows": "pairs", "values": "contacted"})


def applicant_retention(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for applicant cohorts defined by the month and channel of their first application.

    Applications are pre-aggregated to one row per user and month before the per-user window is applied.
    """
    applies = with_report_channel(
        Workspace.open(spark, source_dir, lake_dir).read(ENRICHED_APPLIES)
    )
    user_months = (
        applies.filter(F.col("usr_id").isNotNull())
        .groupBy("usr_id", month_start(F.col("apply_date")).alias("active_month"))
        .agg(F.min(F.struct("apply_datetime", "apply_id", "channel")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("usr_id")))
    )
    cohort_month = month_start(F.col("first.apply_datetime"))
    cohort_window = Window.partitionBy("cohort_month", "first_channel").orderBy(
        "months_since"
    )
    return (
        user_months.groupBy(
            cohort_month.alias("cohort_month"),
            F.col("first.channel").alias("first_channel"),
            F.round(F.months_between("active_month", cohort_month))
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn("cohort_size", F.first("users").over(cohort_window))
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def qualified_share_drivers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decompose each channel's year-over-year change in qualified share into mix and rate effects.

    Uses Kitagawa's decomposition, so each breakdown accounts for the full change. A segment's ``rate_effect`` is its
    change in qualified share times its mean weight. Its ``mix_effect`` is its change in weight times the difference
    between its mean share and the channel's. A segment present in only one of the two months has only a mix effect.
    """
    scored = (
        Workspace.open(spark, source_dir, lake_dir)
        .read(ENRICHED_APPLIES)
        .dropna(subset="score")
    )
    applies = with_report_channel(scored)
    segment_cols = [F.col(name).cast("string").alias(name) for name in SHARE_BREAKDOWNS]
    monthly = applies.groupBy(
        month_start(F.col("apply_date")).alias("month"), "channel", *segment_cols
    ).agg(
        F.count("*").alias("applies"),
        F.count_if(F.col("score") >= QUALIFIED_SCORE_THRESHOLD).alias("qualified"),
    )
    year_lags = {"": 0, "_before": 1}
    group_cols = ["month_start", "channel", "breakdown"]
    agg_exprs = [
        F.sum(F.when(F.col("years") == years, F.col(name)).otherwise(0)).alias(
            name + suffix
        )
        for suffix, years in year_lags.items()
        for name in ("applies", "qualified")
    ]
    yoy_counts = (
        monthly.unpivot(
            ["month", "channel", "applies", "qualified"],
            list(SHARE_BREAKDOWNS),
            "breakdown",
            "segment",
        )
        .withColumn("years", F.explode(F.lit(list(year_lags.values()))))
        .withColumn("month_start", F.add_months("month", 12 * F.col("years")))
        .groupBy(*group_cols, "segment")
        .agg(*agg_exprs)
    )

    totals = {
        name: F.sum(name).over(Window.partitionBy(*group_cols))
        for name in yoy_counts.columns[-4:]
    }
    weight, prev_weight = (
        F.try_divide(f"applies{suffix}", totals[f"applies{suffix}"])
        for suffix in year_lags
    )
    rate, prev_rate = (
        F.try_divide(f"qualified{suffix}", f"applies{suffix}") for suffix in year_lags
    )
    rate, prev_rate = F.coalesce(rate, prev_rate), F.coalesce(prev_rate, rate)
    mean_share = (
        sum(
            F.try_divide(totals[f"qualified{suffix}"], totals[f"applies{suffix}"])
            for suffix in year_lags
        )
        / 2
    )
    effects = {
        "mix_effect": (weight - prev_weight) * ((rate + prev_rate) / 2 - mean_share),
        "rate_effect": (rate - prev_rate) * (weight + prev_weight) / 2,
    }
    return yoy_counts.withColumns(effects).dropna(subset="mix_effect")
