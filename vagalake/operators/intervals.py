"""Operators for overlapping date periods and event sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vagalake.functions.times import MIN_DATE, time_bucket
from vagalake.operators.joins import lookup_join


def is_active_on(day: Column) -> Column:
    """Return whether ``day`` falls in the half-open interval [``from_day``, ``until_day``)."""
    return (F.col("from_day") <= day) & (day < F.col("until_day"))


def compact_periods(
    periods: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Compact each key's periods while preserving the maximum ``priority_cols`` value on every day.

    Each period is split at the day whose ordinal has the most trailing binary zeros, and halves with equal bounds
    are deduplicated by highest priority. Any day has only about twenty possible split points, so the number of
    rows per key and calendar day is bounded regardless of input size.
    """
    start_ordinal, end_ordinal = (
        F.date_diff(column, F.expr(MIN_DATE)) for column in ("from_day", "until_day")
    )
    alignment = F.pow(
        2, F.length(F.bin(start_ordinal.bitwiseXOR(end_ordinal))) - 1
    ).cast("int")
    from_day = F.col("from_day")
    split_day = F.col("until_day") - end_ordinal % alignment
    until_day = F.col("until_day")
    return (
        periods.filter(from_day < until_day)
        .select(
            *keys,
            *priority_cols,
            F.stack(F.lit(2), from_day, split_day, split_day, until_day).alias(
                "from_day", "until_day"
            ),
        )
        .filter(from_day < until_day)
        .groupBy(*keys, "from_day", "until_day")
        .agg(F.max(F.struct(*priority_cols)).alias("_best"))
        .select(*keys, "from_day", "until_day", "_best.*")
    )


def resolve_overlaps(
    periods: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Make each key's periods non-overlapping, keeping the maximum ``priority_cols`` value for each day.

    Each key's timeline is split at every period boundary, giving at most one segment per calendar day, and each
    segment takes the highest-priority period that covers it. The result contains the keys, ``from_day``,
    ``until_day`` and the ``priority_cols``.
    """
    periods = compact_periods(periods, keys, priority_cols)
    segments = (
        periods.select(*keys, F.explode(F.array("from_day", "until_day")).alias("_cut"))
        .distinct()
        .withColumn(
            "_next_cut", F.lead("_cut").over(Window.partitionBy(*keys).orderBy("_cut"))
        )
    )
    return (
        periods.join(segments, list(keys))
        .filter(is_active_on(F.col("_cut")))
        .groupBy(*keys, "_cut", "_next_cut")
        .agg(F.max(F.struct(*priority_cols)).alias("_best"))
        .select(
            *keys,
            F.col("_cut").alias("from_day"),
            F.col("_next_cut").alias("until_day"),
            "_best.*",
        )
    )


def daily_counts(
    periods: DataFrame, keys: Sequence[str], day_col: str, count_col: str
) -> DataFrame:
    """Count active periods per key and day, using a running sum over period boundaries.

    Only the counts are exploded into days, never the periods. Days with no active period are omitted.
    """
    window = Window.partitionBy(*keys).orderBy("_cut")
    active_counts = (
        periods.select(
            *keys, F.posexplode(F.array("from_day", "until_day")).alias("_ends", "_cut")
        )
        .groupBy(*keys, "_cut")
        .agg(F.sum(F.when(F.col("_ends") == 1, -1).otherwise(1)).alias("_change"))
        .withColumns(
            {
                count_col: F.sum("_change").over(window),
                "_last": F.lead("_cut").over(window) - 1,
            }
        )
    )
    return active_counts.filter(F.col(count_col) > 0).select(
        *keys, F.explode(F.sequence("_cut", "_last")).alias(day_col), count_col
    )


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans (``session_start``, ``session_end``) that are at most ``gap`` apart.

    A span is a single event or a previously computed session. Spans that start in the same time bucket of width
    ``gap`` belong to one session and are pre-aggregated before the shuffle, so even a continuously active key
    contributes only one row per bucket to the window.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    buckets = spans.groupBy(
        *keys, time_bucket(F.col("session_start"), gap).alias("_slot")
    ).agg(*aggregations)
    window = Window.partitionBy(*keys).orderBy("_slot")
    session_expiry = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        buckets.withColumn("_after_break", F.col("session_start") > session_expiry)
        .withColumn("_session", F.count_if("_after_break").over(window))
        .groupBy(*keys, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def join_sessions(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    gap: timedelta,
) -> DataFrame:
    """Join each event to the session that it falls in or follows by at most ``gap``, dropping unmatched events."""
    start = F.col("session_start")
    end = F.col("session_end") + F.lit(gap)
    bucketed_sessions = sessions.withColumn(
        "_slot", F.explode(F.sequence(time_bucket(start, gap), time_bucket(end, gap)))
    )
    bucketed_events = events.withColumn("_slot", time_bucket(F.col(event_time), gap))
    in_session = F.col(event_time).between(start, end)
    return lookup_join(
        bucketed_events, bucketed_sessions, [*keys, "_slot"], "inner", in_session
    ).drop("_slot")
