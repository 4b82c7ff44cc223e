"""Skew-resistant window operations that avoid processing all rows of a key in a single task.

A window partitioned by key sorts all of that key's rows in one task. These operators instead range-partition the rows
into roughly equal sizes, regardless of key distribution. Each range is processed independently, and one summary row
per key and range passes state on to later ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vagalake.session import materialize

RANGE_COLUMN = "_range"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a key's task receives at most that many rows from each
    input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` in the key's preceding rows. ``order_by`` is ascending and unique per key."""
    partitioned = _in_ranges(df, keys, order_by)
    last_in_range = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    local_previous = F.last(value, ignorenulls=True).over(
        _before([*keys, RANGE_COLUMN], order_by)
    )
    joined = _with_prefix_aggregate(
        partitioned, keys, last_in_range, F.last("_summary", ignorenulls=True)
    )
    return joined.select(
        *df.columns, F.coalesce(local_previous, "_carried").alias(output_col)
    )


def with_greatest_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` in the key's preceding rows. ``order_by`` is ascending and unique per key."""
    partitioned = _in_ranges(df, keys, order_by)
    local_max = F.max(value).over(_before([*keys, RANGE_COLUMN], order_by))
    joined = _with_prefix_aggregate(partitioned, keys, F.max(value), F.max("_summary"))
    return joined.select(
        *df.columns, F.greatest(local_max, "_carried").alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the per-key ``total_<name>`` for each amount.

    ``order_by`` is ascending and must be unique per key.
    """
    partitioned = _in_ranges(df, keys, order_by)
    range_sums = partitioned.groupBy(*keys, RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = range_sums.select(
        *keys,
        RANGE_COLUMN,
        *(
            F.zeroifnull(F.sum(name).over(_before(keys, [RANGE_COLUMN]))).alias(
                f"running_{name}"
            )
            for name in amounts
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"total_{name}")
            for name in amounts
        ),
    )
    window = (
        Window.partitionBy(*keys, RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return (
        _join_ranges(partitioned, offsets, keys)
        .withColumns(running_totals)
        .drop(RANGE_COLUMN)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's row count (``rows``), non-null count (``values``) and linearly interpolated quantiles.

    Spark's ``percentile`` gives the same results, but holds all the distinct values of a key in one task.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("rows"), F.count(value_col).alias("values")
    )
    cumulative_counts = with_running_totals(
        counts, keys, [value_col], {"values": F.col("values")}
    )

    def value_at(index: Column) -> Column:
        contains_index = (F.col("running_values") - F.col("values") <= index) & (
            index < F.col("running_values")
        )
        return F.max(F.when(contains_index, F.col(value_col)))

    def interpolate(quantile: float) -> Column:
        position = (F.col("total_values") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )


def _in_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and add the partition ID. Bounds are sampled, so materialize to keep them stable across reads."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def _before(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_prefix_aggregate(
    partitioned: DataFrame, keys: Sequence[str], range_agg: Column, prefix_agg: Column
) -> DataFrame:
    """Add ``_carried``: ``prefix_agg`` applied to the ``_summary`` values of the key's preceding ranges."""
    prefixes = (
        partitioned.groupBy(*keys, RANGE_COLUMN)
        .agg(range_agg.alias("_summary"))
        .select(
            *keys,
            RANGE_COLUMN,
            prefix_agg.over(_before(keys, [RANGE_COLUMN])).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    # Safe to broadcast: only the key spanning the start of a range has a prefix, so there is at most one row per range.
    return _join_ranges(partitioned, F.broadcast(prefixes), keys)


def _join_ranges(
    partitioned: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each range's summary to its rows. Keys are compared as a struct to make the join null-safe."""
    join_key = F.struct(*keys, RANGE_COLUMN)
    keyed_summaries = summaries.withColumn("_key", join_key).drop(*keys, RANGE_COLUMN)
    return (
        partitioned.withColumn("_key", join_key)
        .join(keyed_summaries, "_key", "left")
        .drop("_key")
    )
