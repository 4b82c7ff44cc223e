"""Large-table joins that avoid per-key Cartesian products and never process a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from vagalake.functions.times import time_bucket
from vagalake.functions.values import is_true
from vagalake.operators.bloom import KeyFilter
from vagalake.operators.ordered import first_per_key, with_previous
from vagalake.session import materialize


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with a bounded number of rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits the fact table's skewed partitions
    across tasks. Skew join optimization only applies when both sides are read directly from a shuffle, and a
    lookup that was just aggregated by the same keys would skip its shuffle. Adding a hash of the join keys to the
    condition forces that shuffle.

    ``where`` is an additional join condition. The two sides must not share column names other than the keys.
    """
    fact_keys = [F.col(key) for key in keys]
    lookup_keys = [
        F.col(f"_lookup_{key}").cast(facts.schema[key].dataType) for key in keys
    ]
    conditions = [a == b for a, b in zip(fact_keys, lookup_keys)] + [
        F.hash(*fact_keys) == F.hash(*lookup_keys)
    ]
    if where is not None:
        conditions.append(where)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing``, without shuffling it, into rows whose keys may be in ``batch`` and definite non-matches.

    If the batch has too many keys for a Bloom filter of bounded size, all rows are returned as possible matches.
    """
    key_filter = KeyFilter.of(batch, keys)
    return key_filter.passing(existing), key_filter.rejected(existing)


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose keys may be in ``batch``. See :func:`split_by_keys`."""
    return split_by_keys(existing, batch, keys)[0]


def with_followed_flag(
    events: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    event_time: str,
    outcome_time: str,
    within: timedelta,
    name: str,
) -> DataFrame:
    """Flag events that have an outcome with the same keys at the event time or at most ``within`` later.

    With time buckets of width ``within``, that interval covers the end of one bucket and the start of the next.
    Only two timestamps are needed per key and bucket: its last outcome and the next bucket's first.
    """
    outcome_ts = F.col(outcome_time)
    bucket = time_bucket(F.col(outcome_time), within)
    bounds = (
        outcomes.select(*keys, outcome_time)
        .dropna()
        .withColumn("_slots_back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (bucket - F.col("_slots_back")).alias("_slot"))
        .agg(
            F.max(F.when(F.col("_slots_back") == 0, outcome_ts)).alias("_last_here"),
            F.min(F.when(F.col("_slots_back") == 1, outcome_ts)).alias("_first_next"),
        )
    )
    event_ts = F.col(event_time)
    has_outcome = (F.col("_last_here") >= event_ts) | (
        F.col("_first_next") <= event_ts + F.lit(within)
    )
    joined = lookup_join(
        events.withColumn("_slot", time_bucket(event_ts, within)),
        bounds,
        [*keys, "_slot"],
    )
    return joined.select(*events.columns, is_true(has_outcome).alias(name))


def with_first_after(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    anchor_time: str,
    event_time: str,
) -> DataFrame:
    """Add the ``event_time`` of the earliest event at or after each anchor. Expects one anchor per key."""
    anchors = materialize(anchors)
    later_events = lookup_join(
        events.select(*keys, event_time),
        anchors,
        keys,
        "inner",
        F.col(event_time) >= F.col(anchor_time),
    )
    combined = anchors.unionByName(later_events, allowMissingColumns=True)
    return combined.groupBy(*anchors.columns).agg(F.min(event_time).alias(event_time))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time, dropping unmatched rows.

    ``prefer`` breaks ties between right rows with the same time. Both sides are unioned into a timeline and
    deduplicated by side, key and time before the shuffle. Right rows are then forward-filled to each left time.

    A Bloom filter on the left keys drops non-matching right rows at the scan, so joining a small batch to a long
    history shuffles little more than the rows for the batch's keys.
    """
    payload = [column for column in right.columns if column not in keys]
    is_date_type = right.schema[right_time].dataType == DateType()
    key_filter = KeyFilter.of(left, keys)
    right = key_filter.passing(right.dropna(subset=[*keys, right_time]))
    if key_filter.is_overfull and not is_date_type:
        # A timestamp timeline is sorted and materialized, so removing false positives is worth an exact semi join.
        right = lookup_join(right, left.select(*keys).distinct(), keys, "left_semi")
    right_events = right.withColumns({"_at": F.col(right_time), "_asks": F.lit(False)})
    left_events = left.select(
        *keys, F.col(left_time).alias("_at"), F.lit(True).alias("_asks")
    ).dropna()
    events = first_per_key(
        right_events.unionByName(left_events, allowMissingColumns=True),
        [*keys, "_at", "_asks"],
        prefer,
    )
    timeline = events.select(
        *keys,
        "_at",
        "_asks",
        F.when(~F.col("_asks"), F.struct(*payload)).alias("_offer"),
    )

    if is_date_type:
        # Each key has at most two rows per calendar day, so a plain window is safe even for hot keys.
        window = (
            Window.partitionBy(*keys)
            .orderBy("_at", "_asks")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        timeline = timeline.withColumn(
            "_match", F.last("_offer", ignorenulls=True).over(window)
        )
    else:
        timeline = with_previous(
            timeline, keys, ["_at", "_asks"], F.col("_offer"), "_match"
        )

    matched_events = timeline.filter(F.col("_asks") & F.col("_match").isNotNull())
    matches = matched_events.select(*keys, F.col("_at").alias(left_time), "_match.*")
    return lookup_join(left, matches, [*keys, left_time], "inner")
