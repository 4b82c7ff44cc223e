"""Calendar tables that label each date in a report window with its comparison period and day type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.labels import month_name, month_year_label
from vagalake.settings import HISTORY_WINDOW, REPORT_MONTH, REPORT_WINDOW
from vagalake.sources.tables import Sources

CURRENT_PERIOD = "Atual"
EARLIER_PERIOD = "YoY"
WORKING_DAY = "Dia Útil"
HOLIDAY = "Feriado"
WEEKEND = "Fim de Semana"

# (report month, months back, years back) for the two report windows, plus February of a leap year and the next year.
DEFAULT_CALENDARS = (
    (REPORT_MONTH, *REPORT_WINDOW),
    (REPORT_MONTH, *HISTORY_WINDOW),
    (Month(2024, 2), 0, 1),
    (Month(2025, 2), 0, 1),
)


def get_period_label(
    date_column: Column,
    month: Month,
    months_back: int,
    current_label: str = CURRENT_PERIOD,
) -> Column:
    """Label a date as either the current period (the window ending in ``month``) or the comparison period."""
    return F.when(
        month.window(months_back).covers(date_column), current_label
    ).otherwise(EARLIER_PERIOD)


def with_day_type(df: DataFrame, date_column: Column, dim_date: DataFrame) -> DataFrame:
    """Add ``day_type``: weekend, holiday or working day. A holiday on a weekend counts as weekend."""
    holidays = (
        dim_date.filter("is_holiday")
        .select(F.col("cal_date").alias("_holiday"))
        .distinct()
    )
    day_type = (
        F.when(F.weekday(date_column) >= 5, WEEKEND)
        .when(F.col("_holiday").isNotNull(), HOLIDAY)
        .otherwise(WORKING_DAY)
    )
    return df.join(holidays, date_column == F.col("_holiday"), "left").select(
        *df.columns, day_type.alias("day_type")
    )


def build_calendar_table(
    dim_date: DataFrame, month: Month, months_back: int, years_back: int
) -> DataFrame:
    """Return one labelled row per date in a report window, including dates missing from the date dimension."""
    date_column = F.col("cal_date")
    calendar_df = (
        month.window(months_back, years_back)
        .as_frame(dim_date.sparkSession)
        .select(
            F.lit(month.first).alias("report_month"),
            F.lit(months_back).alias("months_back"),
            F.lit(years_back).alias("years_back"),
            date_column,
            get_period_label(date_column, month, months_back).alias("period"),
            month_name(F.month(date_column)).alias("month_name"),
            month_year_label(F.year(date_column), F.month(date_column)).alias(
                "month_year"
            ),
        )
    )
    return with_day_type(calendar_df, date_column, dim_date)


def report_calendar(
    spark: SparkSession,
    source_dir: str,
    calendars: Sequence[tuple[Month, int, int]] = DEFAULT_CALENDARS,
) -> DataFrame:
    """Return the dates in month-over-month and year-over-year windows, with period, month labels and day type."""
    dim_date = Sources(spark, source_dir).dimension("dim_date")
    return reduce(
        DataFrame.union,
        (build_calendar_table(dim_date, *calendar) for calendar in calendars),
    )
