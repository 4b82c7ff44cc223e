"""Forecast of daily applications per channel for the report month, based on prior history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vagalake.days import ONE_DAY, Days, Month
from vagalake.functions.channels import CANDIDATE_CHANNELS
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import HOLIDAY, with_day_type
from vagalake.settings import REPORT_MONTH
from vagalake.sources.datasets import ENRICHED_APPLIES

LOOKBACK = timedelta(days=28)

# Pseudo-counts added to both actual and expected applications, which shrink their ratio towards 1.
PROFILE_PRIOR = 200
LEVEL_PRIOR = 10
SEASON_PRIOR = 1000


def forecast_month(
    daily_df: DataFrame, dim_date_df: DataFrame, month: Month, channels: Sequence[str]
) -> DataFrame:
    """Return each channel's daily ``applies`` for a month, with a ``forecast`` fitted on all earlier days.

    The forecast is the product of three factors: the channel's weekday or holiday baseline, its level over the last
    four weeks, and a seasonal factor comparing the same month last year with the four weeks preceding it.
    Days with no applications in any channel are treated as outages and excluded from training.
    """
    day = F.col("apply_date")
    date_range_df = daily_df.agg(
        F.sequence(F.least(F.min(day), F.lit(month.first)), F.lit(month.last)).alias(
            "days"
        )
    )
    calendar_df = with_day_type(
        date_range_df.select(F.explode("days").alias("apply_date")), day, dim_date_df
    )
    is_training_day = (day < F.lit(month.first)) & (
        F.sum("applies").over(Window.partitionBy(day)) > 0
    )
    series_df = (
        calendar_df.withColumn("channel", F.explode(F.lit(list(channels))))
        .join(daily_df, ["channel", "apply_date"], "left")
        .fillna(0, ["applies"])
        .withColumn(
            "kind", F.when(F.col("day_type") != HOLIDAY, F.weekday(day)).otherwise(-1)
        )
        .withColumn("known", F.when(is_training_day, F.col("applies")))
    )

    channel_window = Window.partitionBy("channel")
    pooled_mean = F.coalesce(
        F.avg("known").over(Window.partitionBy("kind")),
        F.avg("known").over(channel_window),
        F.lit(0.0),
    )
    baseline_df = (
        series_df.withColumn("usual", pooled_mean)
        .withColumn(
            "usual", F.col("usual") * _actual_to_baseline_ratio(channel_window, prior=0)
        )
        .withColumn(
            "usual",
            F.col("usual")
            * _actual_to_baseline_ratio(
                Window.partitionBy("channel", "kind"), PROFILE_PRIOR
            ),
        )
    )
    last_year = month.shifted(-12)
    level = _actual_to_baseline_ratio(
        channel_window, LEVEL_PRIOR, _lookback_days(month)
    )
    month_ratio, lookback_ratio = (
        _actual_to_baseline_ratio(channel_window, SEASON_PRIOR, days)
        for days in (last_year.window(), _lookback_days(last_year))
    )
    forecast_df = baseline_df.select(
        "channel",
        day,
        "applies",
        (F.col("usual") * level * month_ratio / lookback_ratio).alias("forecast"),
    )
    return forecast_df.filter(month.window().covers(day))


def _lookback_days(month: Month) -> Days:
    return Days.between(month.first - LOOKBACK, month.first - ONE_DAY)


def _actual_to_baseline_ratio(
    window: WindowSpec, prior: float, days: Days | None = None
) -> Column:
    """Return the smoothed ratio of actual to baseline applications over a window, optionally limited to ``days``."""
    is_included = F.col("known").isNotNull() & (
        days.covers(F.col("apply_date")) if days else F.lit(True)
    )
    actual, baseline = (
        F.zeroifnull(F.sum(F.when(is_included, F.col(name))).over(window))
        for name in ("known", "usual")
    )
    return F.zeroifnull(F.try_divide(actual + prior, baseline + prior))


def daily_applies_forecast(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Return actual and forecast daily applications per candidate channel for the report month."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    daily_df = (
        workspace.read(ENRICHED_APPLIES, month.window().and_all_before())
        .groupBy(F.col("report_channel").alias("channel"), "apply_date")
        .agg(F.count("*").alias("applies"))
    )
    return forecast_month(
        daily_df, workspace.dimension("dim_date"), month, CANDIDATE_CHANNELS
    )
