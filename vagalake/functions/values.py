"""Column helpers for conditions, null handling and aggregations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Indefinido"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, or return false if empty. Builds a balanced tree to limit expression depth."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def case_when(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` rules. Null conditions count as false."""
    (condition, value), *rest = rules
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def word_array_literal(words: Iterable[str]) -> Column:
    """Build a constant array of words, sent to the JVM as a single literal rather than one per word."""
    return F.split(F.lit(" ".join(words)), " ")


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.when(~F.isnan(number), number)


def coalesce_undefined(category: Column) -> Column:
    """Cast a category to a string for chart labels, replacing null with ``UNDEFINED``."""
    return F.coalesce(category.cast("string"), F.lit(UNDEFINED))


def parse_canonical_id(text: Column) -> Column:
    """Parse an integer ID, returning null for non-canonical forms such as ``007`` or ``7 ``."""
    parsed_id = text.try_cast("bigint")
    return F.when(parsed_id.cast("string") == text, parsed_id)


def count_distinct_with_null(value: Column) -> Column:
    """Count distinct values, including null."""
    return F.count_distinct(value) + F.coalesce(
        F.max(value.isNull().cast("bigint")), F.lit(0)
    )


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change, or null if ``previous`` is zero or null."""
    return F.try_divide(current - previous, previous)


def checksum(columns: Iterable[str]) -> Column:
    """Sum row hashes into an order-independent checksum that is partially aggregated before the shuffle.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    values = [F.col(name) for name in columns]
    return F.sum(F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(19,0)"))
