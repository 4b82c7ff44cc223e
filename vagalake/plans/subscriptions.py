"""Point-in-time lookups of a candidate's subscription plan.

Two conventions are in use. Searches and the subscriber base are evaluated at end of day (23:59:59), with both
period bounds inclusive. Contacts are evaluated at their own timestamp, with ``valid_to`` exclusive.
In both, a period with a null ``valid_to`` never matches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days
from vagalake.functions.tiers import UNKNOWN_TIER
from vagalake.functions.times import combine_date_time, month_start
from vagalake.operators.intervals import is_active_on, resolve_overlaps
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import first_per_key
from vagalake.plans.dimensions import with_tier
from vagalake.session import materialize

END_OF_DAY = timedelta(hours=23, minutes=59, seconds=59)

# Resolve a user's overlapping subscriptions by latest start, then by highest plan id.
PLAN_PRECEDENCE = ("valid_from", "plan_id")


def with_day_periods(history: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Add the date range ``[from_day, until_day)`` over which each history row is valid at end of day.

    Ranges are clipped to the bounds of ``days``, and rows with an empty range are dropped.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    from_day = F.to_date(start) + (
        start > combine_date_time(F.to_date(start), END_OF_DAY)
    ).cast("int")
    until_day = F.to_date(end) + (
        end >= combine_date_time(F.to_date(end), END_OF_DAY)
    ).cast("int")
    bounds = days or ALL_DAYS
    first_day, last_day = (
        F.to_date(F.lit(str(day))) for day in (bounds.first, bounds.last)
    )
    return (
        history.dropna(subset=["valid_from", "valid_to"])
        .withColumns(
            {
                "from_day": F.greatest(from_day, first_day),
                "until_day": F.least(until_day, last_day + 1),
            }
        )
        .filter(F.col("from_day") < F.col("until_day"))
        .drop("valid_to")
    )


def get_plan_periods(subscriptions: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Return each user's ``plan_id`` as non-overlapping periods."""
    periods = resolve_overlaps(
        with_day_periods(subscriptions, days), ["usr_id"], PLAN_PRECEDENCE
    )
    return periods.drop("valid_from")


def get_tier_periods(
    subscriptions: DataFrame, plan_history: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return each user's ``subscription`` tier as non-overlapping periods, excluding days with no plan version."""
    versions = resolve_overlaps(
        _prepare_plan_versions(plan_history), ["plan_id"], ["plan_key", "subscription"]
    )
    versions = versions.withColumnsRenamed(
        {"from_day": "_since", "until_day": "_until"}
    )
    intersection = {
        "from_day": F.greatest("from_day", "_since"),
        "until_day": F.least("until_day", "_until"),
    }
    has_overlap = intersection["from_day"] < intersection["until_day"]
    user_plans = lookup_join(
        get_plan_periods(subscriptions, days),
        versions,
        ["plan_id"],
        "inner",
        has_overlap,
    )
    return user_plans.withColumns(intersection).select(
        "usr_id", "from_day", "until_day", "subscription"
    )


def with_plan_version(
    df: DataFrame, plan_history: DataFrame, date_col: str
) -> DataFrame:
    """Add the lowercase name, price and tier of each row's ``plan_id`` as of end of day on ``date_col``.

    Overlapping versions are resolved by highest ``plan_key``. Plans are a dimension table, so each plan's versions
    are few enough to collect into an array.
    """
    plan_columns = ["user_plan", "user_plan_price", "subscription"]
    version = F.struct("plan_key", "from_day", "until_day", *plan_columns)
    versions = (
        _prepare_plan_versions(plan_history)
        .groupBy("plan_id")
        .agg(F.collect_list(version).alias("_versions"))
    )
    active_versions = F.filter(
        "_versions",
        lambda v: (v.from_day <= F.col(date_col)) & (F.col(date_col) < v.until_day),
    )
    return (
        lookup_join(df, versions, ["plan_id"])
        .withColumn("_version", F.array_max(active_versions))
        .select(*df.columns, *(f"_version.{column}" for column in plan_columns))
        .fillna(UNKNOWN_TIER, ["subscription"])
    )


def get_plans_at_end_of_day(
    user_days: DataFrame,
    subscriptions: DataFrame,
    plan_history: DataFrame,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Return at most one plan per user and ``plan_date``, as of end of day. Each ``plan_date`` must be in ``days``.

    The subscription history is joined only to the requested users, deduplicated to one row per user and day.
    Overlapping subscriptions are resolved before the next shuffle.
    """
    lookup_keys = user_days.select("usr_id", "plan_date").distinct()
    periods = with_day_periods(subscriptions, days)
    active_periods = lookup_join(
        periods, lookup_keys, ["usr_id"], "inner", is_active_on(F.col("plan_date"))
    )
    plan_ids = active_periods.groupBy(*lookup_keys.columns).agg(
        F.max(F.struct(*PLAN_PRECEDENCE))["plan_id"].alias("plan_id")
    )
    return with_plan_version(plan_ids, plan_history, "plan_date")


def get_active_plans(
    user_days: DataFrame, subscriptions: DataFrame, plan_history: DataFrame
) -> DataFrame:
    """Return every subscription and plan version active at end of day on each user's ``plan_date``.

    Subscriptions are joined to the user's months first, then to the days within those months. This spreads a skewed
    user across tasks and keeps the work proportional to the output size.
    """
    day, month = F.col("plan_date"), F.col("_month")
    lookup_keys = materialize(
        user_days.select("usr_id", day).dropna().distinct()
    ).withColumn("_month", month_start(day))
    overlaps_month = (F.col("from_day") <= F.last_day(month)) & (
        month < F.col("until_day")
    )
    user_months = lookup_keys.select("usr_id", month).distinct()
    periods_by_month = lookup_join(
        with_day_periods(subscriptions),
        user_months,
        ["usr_id"],
        "inner",
        overlaps_month,
    )
    active_periods = lookup_join(
        periods_by_month, lookup_keys, ["usr_id", "_month"], "inner", is_active_on(day)
    )
    active_periods = active_periods.select("usr_id", day, "plan_id", "valid_from")
    plans = lookup_join(
        active_periods,
        _prepare_plan_versions(plan_history),
        ["plan_id"],
        where=is_active_on(day),
    )
    return plans.drop("from_day", "until_day").fillna(UNKNOWN_TIER, ["subscription"])


def get_plans_at_contact_time(
    contacts_src: DataFrame, subscriptions: DataFrame, plan_history: DataFrame
) -> DataFrame:
    """Return one plan per candidate and ``contact_date``, as of that day's last contact.

    Overlapping subscriptions are resolved by highest plan id. Plan attributes come from the plan's latest version.
    """
    last_contacts = (
        contacts_src.filter(F.isnotnull("usr_id") & F.isnotnull("contact_ts"))
        .groupBy("usr_id", F.to_date("contact_ts").alias("contact_date"))
        .agg(F.max("contact_ts").alias("contact_ts"))
    )
    contact_ts = F.col("contact_ts")
    is_active = (F.col("valid_from") <= contact_ts) & (contact_ts < F.col("valid_to"))
    # Use an inner join and a union, because Spark can't split a skewed user's history on the right side of a left join.
    active_periods = lookup_join(
        subscriptions, last_contacts, ["usr_id"], "inner", is_active
    )
    plan_ids = (
        last_contacts.unionByName(
            active_periods.select(*last_contacts.columns, "plan_id"),
            allowMissingColumns=True,
        )
        .groupBy(*last_contacts.columns)
        .agg(F.max("plan_id").alias("plan_id"))
    )
    latest_versions = first_per_key(plan_history, ["plan_id"], [F.desc("plan_key")])
    plan_name = F.coalesce(F.lower("user_plan"), F.lit("none")).alias("user_plan")
    plans = lookup_join(plan_ids, latest_versions, ["plan_id"]).select(
        "usr_id", "contact_date", plan_name, "user_plan_price"
    )
    return with_tier(plans)


def _prepare_plan_versions(plan_history: DataFrame) -> DataFrame:
    return with_tier(
        with_day_periods(plan_history)
        .drop("valid_from")
        .withColumn("user_plan", F.lower("user_plan"))
    )
