"""Chart label formatting for abbreviated numbers, percentages and Portuguese month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.values import word_array_literal

MONTH_NAMES = (
    "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
).split()

# The SI prefixes for 1, 1000, 1000², and so on.
SI_PREFIXES = ("", "K", "M", "G", "T")

# Round using decimals: with doubles, floating-point error could round ties such as 1.35 either way.
EXACT_DECIMAL_TYPE = "decimal(21,3)"


def si_label(number: Column, decimals: int = 1) -> Column:
    """Format a number with an SI prefix, rounding half to even: ``12.0``, ``1.5K``, ``1.0M``."""
    num_digits = F.length(F.abs(number).cast("bigint").cast("string"))
    power = F.least(((num_digits - 1) / 3).cast("int"), F.lit(len(SI_PREFIXES) - 1))
    scaled = number.cast(EXACT_DECIMAL_TYPE) / F.pow(1000, power).cast(
        EXACT_DECIMAL_TYPE
    )
    return F.concat(
        F.bround(scaled, decimals).cast("string"),
        F.get(word_array_literal(SI_PREFIXES), power),
    )


def percent_label(part: Column, total: Column, decimals: int = 1) -> Column:
    """Format a percentage, rounded half to even, without trailing zeros: ``50%``, ``12.3%``. Null if ``total`` is 0."""
    percent = (
        F.bround(
            F.try_divide(part.cast(EXACT_DECIMAL_TYPE), total.cast(EXACT_DECIMAL_TYPE)),
            decimals + 2,
        )
        * 100
    )
    return F.concat(F.regexp_replace(percent.cast("string"), r"\.?0+$", ""), F.lit("%"))


def month_name(month: Column) -> Column:
    """Return the Portuguese month name, e.g. ``Março`` for 3."""
    return F.try_element_at(word_array_literal(MONTH_NAMES), month)


def month_abbreviation(month: Column) -> Column:
    """Return the three-letter Portuguese month abbreviation, e.g. ``Mar`` for 3."""
    return F.substring(month_name(month), 1, 3)


def month_year_label(year: Column, month: Column, separator: str = "/") -> Column:
    """Format a month and two-digit year, e.g. ``Mar/24`` for March 2024."""
    return F.concat(
        month_abbreviation(month), F.lit(separator), format_two_digits(year % 100)
    )


def format_two_digits(number: Column) -> Column:
    """Zero-pad a number to two digits, e.g. ``03`` for 3."""
    return F.lpad(number.cast("string"), 2, "0")
