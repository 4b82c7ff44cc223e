"""Subscriber analytics: point-in-time plans, subscriber counts per tier, and transitions between tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.days import Days, Month
from vagalake.functions.tiers import PAID_TIERS
from vagalake.functions.times import month_start, date_from_partitions
from vagalake.functions.values import case_when
from vagalake.operators.intervals import daily_counts, is_active_on
from vagalake.operators.ordered import with_greatest_before
from vagalake.plans.subscriptions import (
    PLAN_PRECEDENCE,
    with_day_periods,
    get_active_plans,
    get_plan_periods,
    get_plans_at_contact_time,
    get_tier_periods,
    with_plan_version,
)
from vagalake.plans.workspace import Workspace
from vagalake.settings import REPORT_MONTH, REPORT_WINDOW
from vagalake.sources.datasets import RAW_JOB_SEARCHES
from vagalake.sources.tables import Sources


def user_plan_snapshot(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return all plans active at the end of each day for users who searched that day, including overlaps."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    user_days = workspace.read(RAW_JOB_SEARCHES).select(
        "usr_id", date_from_partitions().alias("plan_date")
    )
    return get_active_plans(
        user_days,
        workspace.table("subscription_history"),
        workspace.dimension("plan_history"),
    )


def contact_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each candidate's plan at contact time, with one row per candidate and day."""
    sources = Sources(spark, source_dir)
    contacts = sources.table("contacts_src")
    subscriptions = sources.table("subscription_history")
    return get_plans_at_contact_time(
        contacts, subscriptions, sources.dimension("plan_history")
    )


def subscriber_base_daily(
    spark: SparkSession, source_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Count subscribers per tier at the end of each report day, as a baseline for per-tier volumes.

    The cost scales with the number of subscriptions, not with subscribers times days.
    """
    sources = Sources(spark, source_dir)
    days = month.window(*REPORT_WINDOW)
    plan_periods = get_plan_periods(sources.table("subscription_history"), days)
    plan_counts = daily_counts(plan_periods, ["plan_id"], "plan_date", "users").filter(
        days.covers(F.col("plan_date"))
    )
    return (
        with_plan_version(plan_counts, sources.dimension("plan_history"), "plan_date")
        .groupBy("plan_date", "subscription")
        .agg(F.sum("users").alias("users"))
        .withColumn(
            "share",
            F.col("users") / F.sum("users").over(Window.partitionBy("plan_date")),
        )
    )


def tier_transitions(
    spark: SparkSession, source_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Count users by tier transition between consecutive month ends. A null tier means the user joined or churned."""
    sources = Sources(spark, source_dir)
    month_ends = [
        report_month.last for report_month in month.trailing(REPORT_WINDOW[0] + 1)
    ]
    counts = _count_plan_transitions(sources.table("subscription_history"), month_ends)
    for side in ("from", "to"):
        plans = counts.select("*", f"{side}.*")
        tier = F.when(F.col(side).isNotNull(), F.col("subscription")).alias(
            f"{side}_tier"
        )
        counts = with_plan_version(
            plans, sources.dimension("plan_history"), "held_on"
        ).select(*counts.columns, tier)
    return counts.groupBy("month_end", "from_tier", "to_tier").agg(
        F.sum("count").alias("users")
    )


def subscription_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each candidate's subscription periods for gaps, overlaps and invalid ranges, grouped by start month.

    During an ``overlap``, a tie-break determines the tier; during a ``gap`` of any length, there is no tier. A
    first period, or one contiguous with the earlier ones, is ``ok``. Periods that are ``endless`` (null end),
    ``reversed`` or ``empty`` are treated as having zero duration and are excluded from comparisons.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    max_prior_end = F.col("reach")
    history = (
        Sources(spark, source_dir)
        .table("subscription_history")
        .withColumn("no_plan", F.isnull("plan_id"))
    )
    sort_keys = ["valid_from", "valid_to", "no_plan", "plan_id"]
    periods = history.groupBy("usr_id", *sort_keys).count()
    audit_rules = [
        (end.isNull(), "endless"),
        (end < start, "reversed"),
        (end == start, "empty"),
        (start < max_prior_end, "overlap"),
        (start > max_prior_end, "gap"),
    ]
    return (
        with_greatest_before(
            periods, ["usr_id"], sort_keys, F.when(start < end, end), "reach"
        )
        .groupBy(
            month_start(start).alias("month_start"),
            case_when(audit_rules, "ok").alias("finding"),
        )
        .agg(
            F.count("*").alias("periods"),
            F.count_distinct("usr_id").alias("users"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )


def _count_plan_transitions(
    subscriptions: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Count users by ``month_end``, previous plan (``from``) and current plan (``to``), shuffling by user once."""

    def active_plan_on(day: date) -> Column:
        plan = F.max(F.when(is_active_on(F.lit(day)), F.struct(*PLAN_PRECEDENCE)))
        return F.when(
            plan.isNotNull(),
            F.struct(F.lit(day).alias("held_on"), plan["plan_id"].alias("plan_id")),
        )

    periods = with_day_periods(subscriptions, Days.of(month_ends))
    user_plans = periods.groupBy("usr_id").agg(
        F.array(*map(active_plan_on, month_ends)).alias("plans")
    )
    plans, month_index = F.col("plans"), F.col("step")
    return (
        user_plans.select(
            plans, F.posexplode(F.lit(list(month_ends[1:]))).alias("step", "month_end")
        )
        .groupBy(
            "month_end",
            plans[month_index].alias("from"),
            plans[month_index + 1].alias("to"),
        )
        .count()
        .dropna(how="all", subset=["from", "to"])
    )


def paid_spell_survival(
    spark: SparkSession, source_dir: str, as_of_date: date = REPORT_MONTH.last
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of continuous paid subscription periods (spells), by starting tier.

    An unpaid day ends a spell; switching between paid tiers does not. A spell that includes ``as_of_date`` is
    right-censored: it is at risk for its observed duration but never counts as ended. Spells are derived from
    periods rather than daily rows, and a user has at most one period per calendar day.
    """
    sources = Sources(spark, source_dir)
    observed_days = Days.of([as_of_date]).and_all_before()
    periods = get_tier_periods(
        sources.table("subscription_history"),
        sources.dimension("plan_history"),
        observed_days,
    )
    by_user = Window.partitionBy("usr_id").orderBy("from_day")
    spells = (
        periods.filter(F.col("subscription").isin(*PAID_TIERS))
        .withColumn("after_break", F.col("from_day") > F.lag("until_day").over(by_user))
        .withColumn("spell", F.count_if("after_break").over(by_user))
        .groupBy("usr_id", "spell")
        .agg(
            F.min_by("subscription", "from_day").alias("first_tier"),
            F.date_diff(F.max("until_day"), F.min("from_day")).alias("spell_days"),
            (F.max("until_day") > F.lit(as_of_date)).alias("runs"),
        )
    )
    ended = F.col("ended")
    censored = F.col("running")
    by_tier = Window.partitionBy("first_tier")
    at_risk = (
        F.sum(ended + censored)
        .over(by_tier.orderBy(F.desc("spell_days")))
        .alias("at_risk")
    )
    return (
        spells.groupBy("first_tier", "spell_days")
        .agg(
            F.count_if(~F.col("runs")).alias("ended"),
            F.count_if("runs").alias("running"),
        )
        .select("first_tier", "spell_days", at_risk, ended, censored)
        .withColumn(
            "survival",
            F.product(1 - ended / F.col("at_risk")).over(by_tier.orderBy("spell_days")),
        )
    )
