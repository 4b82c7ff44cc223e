from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days, Month

day_sets_strategy = st.sets(st.dates(date(2024, 2, 20), date(2024, 3, 10)))


@given(day_sets_strategy, day_sets_strategy)
def test_days_behave_like_sets(left, right):
    assert list(Days.of(left)) == sorted(left)
    assert len(Days.of(left)) == len(left)
    assert Days.of(left) | Days.of(right) == Days.of(left | right)
    assert Days.of(left) & Days.of(right) == Days.of(left & right)
    assert Days.of(left) - Days.of(right) == Days.of(left - right)
    assert (ALL_DAYS - Days.of(left)) | Days.of(left) == ALL_DAYS


@given(day_sets_strategy)
def test_widened_adds_neighbouring_days(days):
    neighbours = {day + timedelta(offset) for day in days for offset in range(-2, 2)}
    assert Days.of(days).widened(before=2, after=1) == Days.of(neighbours)
    assert ALL_DAYS.widened(before=2, after=1) == ALL_DAYS


@pytest.mark.parametrize(
    ("month", "months_back", "years_back", "days"),
    [
        ("2024-03", 5, 1, 365),
        ("2024-03", 11, 2, 1096),
        ("2024-02", 0, 1, 57),
        ("2025-02", 0, 1, 56),
    ],
)
def test_window_sizes(month, months_back, years_back, days):
    assert len(Month.parse(month).window(months_back, years_back)) == days


def test_window_includes_prior_leap_day_only_for_leap_years():
    assert date(2024, 2, 29) not in Month(2025, 2).window(0, 1)
    assert date(2020, 2, 29) in Month(2024, 2).window(0, 4)


def test_rejects_invalid_ranges_and_months():
    with pytest.raises(ValueError, match="ends before it starts"):
        Days.between(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="no month 13"):
        Month(2024, 13)


def test_covers_time_respects_day_boundaries_with_subsecond_precision(spark):
    timestamps = [
        "2023-09-30 23:59:59.999999",
        "2023-10-01 00:00:00",
        "2023-10-01 23:59:59.5",
        "2023-10-02 00:00:00",
    ]
    df = spark.range(1).select(F.explode(F.lit(timestamps)).alias("time"))
    filtered_df = df.filter(
        Days.of([date(2023, 10, 1)]).covers_time(F.col("time").cast("timestamp_ntz"))
    )
    assert [row.time for row in filtered_df.collect()] == timestamps[1:3]


@pytest.mark.parametrize("inverted", [False, True])
def test_many_noncontiguous_days_produce_compact_exact_predicate(spark, inverted):
    full_range = Month(2023, 12).window(35)
    sparse_days = Days.of(list(full_range)[::3])
    days = ~sparse_days if inverted else sparse_days
    date_col = F.col("cal_date")
    for predicate in (
        days.covers(date_col),
        days.covers_time(date_col.cast("timestamp_ntz")),
    ):
        assert str(predicate).count("cal_date") < 10
        assert (
            Days.seen_in(full_range.as_frame(spark).filter(predicate), date_col)
            == days & full_range
        )
