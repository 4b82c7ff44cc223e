"""Date sets and calendar months for job load windows, available lake data and reporting periods."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.values import any_of

ONE_DAY = timedelta(days=1)
DateRange = tuple[date, date]

# Cap the number of range predicates per filter so it stays small enough to compile, even for sparse date sets.
MAX_RANGES = 4


@dataclass(frozen=True)
class Days:
    """A set of dates stored as sorted, inclusive ranges that are neither adjacent nor overlapping.

    Ranges keep predicates short and in a form that Parquet statistics and SQL indexes can use.
    """

    spans: tuple[DateRange, ...] = ()

    def __post_init__(self) -> None:
        merged: list[DateRange] = []
        for first, last in sorted(self.spans):
            if first > last:
                raise ValueError(
                    f"The span from {first} to {last} ends before it starts."
                )
            if merged and first - merged[-1][1] <= ONE_DAY:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        object.__setattr__(self, "spans", tuple(merged))

    @classmethod
    def between(cls, first: date, last: date) -> Days:
        return cls(((first, last),))

    @classmethod
    def of(cls, days: Iterable[date]) -> Days:
        return cls(tuple((day, day) for day in days))

    @classmethod
    def seen_in(cls, df: DataFrame, time_col: Column | str) -> Days:
        """Collect the distinct dates in ``time_col``. Triggers a Spark job that returns at most one row per day."""
        return cls.of(
            row.day
            for row in df.select(F.to_date(time_col).alias("day"))
            .dropna()
            .distinct()
            .collect()
        )

    @property
    def first(self) -> date:
        return self.spans[0][0]

    @property
    def last(self) -> date:
        return self.spans[-1][1]

    def __str__(self) -> str:
        return (
            ", ".join(
                f"{first}" if first == last else f"{first}..{last}"
                for first, last in self.spans
            )
            or "none"
        )

    def __len__(self) -> int:
        return sum((last - first).days + 1 for first, last in self.spans)

    def __iter__(self) -> Iterator[date]:
        for first, last in self.spans:
            yield from map(
                date.fromordinal, range(first.toordinal(), last.toordinal() + 1)
            )

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __or__(self, other: Days) -> Days:
        return Days(self.spans + other.spans)

    def __and__(self, other: Days) -> Days:
        overlaps = (
            (max(a, c), min(b, d)) for a, b in self.spans for c, d in other.spans
        )
        return Days(tuple((first, last) for first, last in overlaps if first <= last))

    def __invert__(self) -> Days:
        starts = [
            date.min.toordinal(),
            *(last.toordinal() + 1 for _, last in self.spans),
        ]
        ends = [
            *(first.toordinal() - 1 for first, _ in self.spans),
            date.max.toordinal(),
        ]
        return Days(
            tuple(
                (date.fromordinal(a), date.fromordinal(b))
                for a, b in zip(starts, ends)
                if a <= b
            )
        )

    def __sub__(self, other: Days) -> Days:
        return self & ~other

    def widened(self, before: int = 0, after: int = 0) -> Days:
        """Extend each range by ``before`` days at the start and ``after`` days at the end."""
        return Days(
            tuple(
                (_add_days_clamped(first, -before), _add_days_clamped(last, after))
                for first, last in self.spans
            )
        )

    def and_all_before(self) -> Days:
        """Return all dates up to and including the latest date in the set."""
        return Days.between(date.min, self.last) if self else self

    def coarsened(self) -> Days:
        """Return a superset with at most ``MAX_RANGES`` ranges by filling the smallest gaps."""
        gaps = [
            (last + ONE_DAY, first - ONE_DAY)
            for (_, last), (first, _) in pairwise(self.spans)
        ]
        widest_first = sorted(gaps, key=lambda gap: gap[0] - gap[1])
        return self | Days(tuple(widest_first[MAX_RANGES - 1 :]))

    def covers(self, day: Column) -> Column:
        """Return a predicate that matches dates in the set."""
        return self._narrowed(self._in_ranges(day, day, "DATE"), day)

    def covers_time(self, timestamp: Column) -> Column:
        """Return a predicate that matches local timestamps on these dates, including the last fractional second."""
        return self._narrowed(self.may_overlap(timestamp, timestamp), timestamp)

    def may_overlap(self, start: Column, end: Column) -> Column:
        """Return a predicate for local time intervals that overlap these dates. May match false positives."""
        return self._in_ranges(start, end, "TIMESTAMP_NTZ")

    def as_array(self) -> Column:
        """Return the dates as an array column."""
        sequences = ", ".join(
            f"sequence(DATE '{first}', DATE '{last}')" for first, last in self.spans
        )
        return (
            F.expr(f"concat({sequences})")
            if sequences
            else F.array().cast("array<date>")
        )

    def as_frame(self, spark: SparkSession, name: str = "cal_date") -> DataFrame:
        """Return the dates as a single-column DataFrame."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self.as_array()).alias(name)
        )

    def _in_ranges(self, start: Column, end: Column, data_type: str) -> Column:
        def overlaps_range(first: date, last: date) -> Column:
            lower_check = (
                end >= F.expr(f"{data_type} '{first}'")
                if first > date.min
                else end.isNotNull()
            )
            return (
                lower_check & (start < F.expr(f"{data_type} '{last + ONE_DAY}'"))
                if last < date.max
                else lower_check
            )

        return any_of(overlaps_range(*span) for span in self.coarsened().spans)

    def _narrowed(self, in_ranges: Column, time_col: Column) -> Column:
        """Make a coarse range predicate exact with an exclusion or inclusion list, whichever is shorter."""
        extra_days = self.coarsened() - self
        if not extra_days:
            return in_ranges
        if len(extra_days) < len(self):
            return in_ranges & ~F.array_contains(
                extra_days.as_array(), time_col.cast("date")
            )
        return in_ranges & F.array_contains(self.as_array(), time_col.cast("date"))


ALL_DAYS = Days.between(date.min, date.max)


@dataclass(frozen=True)
class Month:
    """A calendar month, such as a reporting period."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"There is no month {self.month}.")

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string such as ``2024-03``."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def first(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last(self) -> date:
        return (
            date(self.year, 12, 31)
            if self.month == 12
            else self.shifted(1).first - ONE_DAY
        )

    def shifted(self, months: int) -> Month:
        year, index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, index + 1)

    def trailing(self, months_back: int) -> list[Month]:
        """Return this month and the previous ``months_back`` months, oldest first."""
        return [self.shifted(offset) for offset in range(-months_back, 1)]

    def window(self, months_back: int = 0, years_back: int = 0) -> Days:
        """Return this month, the previous ``months_back`` months, and the same dates in ``years_back`` prior years.

        February 29 is only compared with February 29 of another leap year.
        """
        current_period = Days.between(self.shifted(-months_back).first, self.last)
        prior_dates = (
            _subtract_years(day, years)
            for day in current_period
            for years in range(1, years_back + 1)
        )
        return current_period | Days.of(day for day in prior_dates if day)


def _subtract_years(day: date, years: int) -> date | None:
    month = Month(day.year - years, day.month)
    return month.first.replace(day=day.day) if day.day <= month.last.day else None


def _add_days_clamped(day: date, offset: int) -> date:
    return date.fromordinal(
        min(max(day.toordinal() + offset, date.min.toordinal()), date.max.toordinal())
    )
