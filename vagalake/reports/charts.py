"""Chart tables for the report, containing every value and label the charts display.

Each table covers all channels: ``channel`` identifies the chart, the time columns the bar, and ``category`` the segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.labels import month_abbreviation, month_year_label
from vagalake.operators.summaries import (
    MIN_LABELLED_SHARE,
    hide_small_share_labels,
    build_share_table,
    build_volume_table,
)
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import get_period_label
from vagalake.reports.summaries import (
    APPLIES,
    CONTACTS,
    CONTACTS_APPLIES,
    SERVICE_HEALTH,
    Section,
)
from vagalake.settings import BLOCKED_EMPLOYERS, REPORT_MONTH

MONTHLY_GROUP_COLUMNS = ("channel", "year", "month_num", "month")
YOY_GROUP_COLUMNS = (*MONTHLY_GROUP_COLUMNS, "month_year", "period")
DAILY_GROUP_COLUMNS = (*MONTHLY_GROUP_COLUMNS, "day")


def prepare_chart_data(section: Section, summary: DataFrame, month: Month) -> DataFrame:
    """Filter a section's daily summary to its reported channels, rename the measure to ``stats`` and add axis labels."""
    year = F.col("year")
    month_num = F.col("month_num")
    return (
        summary.filter(F.col(section.channel_column).isin(*section.channels))
        .withColumnsRenamed(
            {
                section.channel_column: "channel",
                section.dataset.measure: "stats",
                "month": "month_num",
            }
        )
        .withColumns(
            {
                "month": month_abbreviation(month_num),
                "month_year": month_year_label(year, month_num),
                "period": get_period_label(
                    F.make_date(year, month_num, F.lit(1)), month, section.window[0]
                ),
            }
        )
    )


def stacked_bars(
    rows: DataFrame,
    category: str,
    bars: Sequence[str],
    decimals: int = 1,
    min_share: float = MIN_LABELLED_SHARE,
    also_hidden: Sequence[str] = (),
) -> DataFrame:
    """Compute stacked bar segments for volume or share charts, hiding labels for segments below ``min_share``."""
    return hide_small_share_labels(
        build_share_table(rows, "stats", category, bars, decimals),
        min_share,
        also_hidden,
    )


def plain_month_bars(
    rows: DataFrame, charts: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return monthly totals per chart, with each month's chronological position (``place``) and period."""
    volumes = build_volume_table(
        rows, "stats", [*charts, "year", "month_num", "month_year", "period"]
    )
    position = F.row_number().over(
        Window.partitionBy(*charts).orderBy("year", "month_num")
    )
    return volumes.select(
        *volumes.columns[:-2], position.alias("place"), "stats", "stats_label"
    )


def monthly_share_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    decimals: int = 1,
    min_share: float = MIN_LABELLED_SHARE,
) -> DataFrame:
    """Return the monthly share of qualified applications per candidate channel, compared year over year."""
    summary = APPLIES.summary(Workspace.open(spark, source_dir, lake_dir), month)
    return stacked_bars(
        prepare_chart_data(APPLIES, summary, month),
        "apply_quali",
        YOY_GROUP_COLUMNS,
        decimals,
        min_share,
    )


def monthly_volume_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    decimals: int = 0,
    min_share: float = MIN_LABELLED_SHARE,
) -> DataFrame:
    """Return monthly contacts from applications per candidate channel, stacked by tier, with whole-number labels."""
    summary = CONTACTS_APPLIES.summary(
        Workspace.open(spark, source_dir, lake_dir), month
    )
    return stacked_bars(
        prepare_chart_data(CONTACTS_APPLIES, summary, month),
        "subscription",
        MONTHLY_GROUP_COLUMNS,
        decimals,
        min_share,
    )


def daily_volume_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    decimals: int = 1,
    min_share: float = MIN_LABELLED_SHARE,
) -> DataFrame:
    """Return daily requests per product channel, stacked by status class. Only labelled segments include the total."""
    summary = SERVICE_HEALTH.summary(Workspace.open(spark, source_dir, lake_dir), month)
    chart_df = prepare_chart_data(SERVICE_HEALTH, summary, month)
    return stacked_bars(
        chart_df,
        "status_label",
        DAILY_GROUP_COLUMNS,
        decimals,
        min_share,
        also_hidden=["total"],
    )


def daily_share_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    decimals: int = 1,
    min_share: float = MIN_LABELLED_SHARE,
) -> DataFrame:
    """Return the daily share of applications by device for each candidate channel."""
    summary = APPLIES.summary(Workspace.open(spark, source_dir, lake_dir), month)
    return stacked_bars(
        prepare_chart_data(APPLIES, summary, month),
        "apply_device_channel",
        DAILY_GROUP_COLUMNS,
        decimals,
        min_share,
    )


def yoy_volume_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
) -> DataFrame:
    """Return monthly contact totals per hirer channel, with prior-year months positioned before current ones."""
    summary = CONTACTS.summary(
        Workspace.open(spark, source_dir, lake_dir), month, blocked_employers
    )
    return plain_month_bars(prepare_chart_data(CONTACTS, summary, month))


def category_share(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Return each channel's share of all applications in the report window."""
    applies = Workspace.open(spark, source_dir, lake_dir).read(
        APPLIES.dataset, month.window(*APPLIES.window)
    )
    return build_share_table(
        applies.withColumn("applies", F.lit(1)), "applies", APPLIES.channel_column
    )
