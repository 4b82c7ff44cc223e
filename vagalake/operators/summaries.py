"""Grouped counts, zero-filling of missing days, and the share and volume tables used by charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from vagalake.days import Days
from vagalake.functions.labels import percent_label, si_label
from vagalake.functions.times import date_to_partitions, date_from_partitions
from vagalake.functions.values import count_distinct_with_null, coalesce_undefined
from vagalake.session import materialize

MIN_LABELLED_SHARE = 0.03


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label_column`` that identifies each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()),
    )


def count_with_ids(
    df: DataFrame,
    group_columns: Sequence[str],
    measure: str,
    id_column: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's row count as ``measure``, its distinct id count as ``ids``, and ``<measure>_per_ids``.

    Each row counts ``weight`` times. Null counts as one distinct id.
    """
    counts = df.groupBy(*group_columns).agg(
        F.zeroifnull(F.sum(F.lit(weight))).alias(measure),
        count_distinct_with_null(F.col(id_column)).alias("ids"),
    )
    return counts.withColumn(f"{measure}_per_ids", F.try_divide(measure, "ids"))


def fill_missing_days(
    summary: DataFrame, category_columns: Sequence[str], days: Days
) -> DataFrame:
    """Zero-fill missing days in a summary by year, month and day, so that an outage shows as a dip in every series.

    Each of the ``days`` without rows gets one per combination of ``category_columns`` in the summary. Days that
    lack only some combinations are unchanged. The days present are observed while the summary is materialized.
    """
    observation = Observation()
    summary = materialize(
        summary.observe(
            observation, F.collect_set(date_from_partitions()).alias("days")
        )
    )
    missing_days = days - Days.of(observation.get["days"])
    if not missing_days:
        return summary
    missing_rows = (
        summary.select(*category_columns, missing_days.as_array().alias("_days"))
        .dropDuplicates()
        .withColumn("_day", F.explode("_days"))
        .withColumns(date_to_partitions(F.col("_day")))
    )
    columns = [
        name if name in missing_rows.columns else F.lit(0).alias(name)
        for name in summary.columns
    ]
    return summary.unionByName(missing_rows.select(*columns))


def build_volume_table(
    df: DataFrame, measure: str, group_columns: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Return the sum of ``measure`` per group, as ``stats`` and ``stats_label``."""
    volumes = df.groupBy(*group_columns).agg(F.sum(measure).alias("stats"))
    return volumes.withColumn("stats_label", si_label(F.col("stats"), decimals))


def build_share_table(
    df: DataFrame,
    measure: str,
    category_column: str,
    group_columns: Sequence[str] = (),
    decimals: int = 1,
) -> DataFrame:
    """Return each category's sum of ``measure``, the group total and its share of that total, each with a label.

    The share label has ``decimals`` decimal places, and the other two at most one. Categories are chart segments,
    so their cardinality per group is low.
    """
    stats, total = F.col("stats"), F.col("total")
    return (
        df.groupBy(
            *group_columns, coalesce_undefined(F.col(category_column)).alias("category")
        )
        .agg(F.sum(measure).alias("stats"))
        .withColumn("total", F.sum(stats).over(Window.partitionBy(*group_columns)))
        .select(
            *group_columns,
            "category",
            "stats",
            F.try_divide(stats, total).alias("share"),
            "total",
            percent_label(stats, total, decimals).alias("share_label"),
            si_label(stats, min(decimals, 1)).alias("stats_label"),
            si_label(total, min(decimals, 1)).alias("total_label"),
        )
    )


def hide_small_share_labels(
    shares: DataFrame,
    min_share: float = MIN_LABELLED_SHARE,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Null out the labels and ``extra_columns`` of segments too small to label. No rows are dropped."""
    meets_min_share = F.col("share") >= min_share
    label_columns = ("share_label", "stats_label", *extra_columns)
    return shares.withColumns(
        {name: F.when(meets_min_share, F.col(name)) for name in label_columns}
    )
