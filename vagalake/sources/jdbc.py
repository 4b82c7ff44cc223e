"""JDBC reads of warehouse tables, with predicate pushdown so that the database returns only the requested days."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ONE_DAY, Days

READ_DEFAULTS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
BACKTICK_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:")
FALSE_PREDICATE = "1 = 0"


@dataclass(frozen=True)
class Warehouse:
    """A SQL database accessed over JDBC.

    Attributes:
        url: the JDBC connection URL.
        options: additional JDBC options, such as ``user`` and ``password``. Excluded from ``repr``.
        tables: a mapping from source table name to database table name, for the tables this database holds.
        max_queries: the maximum number of queries per read, which limits concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    max_queries: int = 32

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table with one query per predicate. The predicates must not overlap."""
        predicates = (
            None if predicates is None else list(predicates) or [FALSE_PREDICATE]
        )
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={**READ_DEFAULTS, **self.options},
        )

    def read_days(
        self, spark: SparkSession, table: str, time_column: str, days: Days
    ) -> DataFrame:
        """Read rows whose ``time_column`` falls on one of ``days``, from midnight to the next midnight (exclusive)."""
        if date.min in days or date.max in days:
            min_date, max_date = self._bounds(spark, table, time_column, "date")
            days &= Days.between(min_date, max_date) if min_date else Days()
        column = self._quoted(time_column)
        predicates = [
            " OR ".join(
                f"({column} >= {_format_midnight_literal(start)} AND {column} < {_format_midnight_literal(end + ONE_DAY)})"
                for start, end in Days.of(chunk).spans
            )
            for chunk in self._shares(list(days))
        ]
        return self.read(spark, table, predicates)

    def read_keys(
        self, spark: SparkSession, table: str, key_column: str, keys: Sequence[int]
    ) -> DataFrame:
        """Read rows matching the given keys, such as the date dimension keys of the requested days."""
        in_lists = (
            ", ".join(f"{key:d}" for key in chunk)
            for chunk in self._shares(sorted(set(keys)))
        )
        return self.read(
            spark,
            table,
            [f"{self._quoted(key_column)} IN ({in_list})" for in_list in in_lists],
        )

    def read_ranges(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read a large table in full, range-partitioned on an integer column."""
        min_id, max_id = self._bounds(spark, table, id_column, "bigint")
        ids = range(0) if min_id is None else range(min_id, max_id + 1)
        column = self._quoted(id_column)
        range_predicates = [
            f"{column} BETWEEN {chunk[0]} AND {chunk[-1]}"
            for chunk in self._shares(ids)
        ]
        return self.read(spark, table, [*range_predicates, f"{column} IS NULL"])

    def _bounds(
        self, spark: SparkSession, table: str, column: str, data_type: str
    ) -> tuple:
        column = self._quoted(column)
        bounds_df = self.read(
            spark,
            f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) ends",
        )
        return tuple(
            bounds_df.select(
                *(F.col(name).cast(data_type) for name in bounds_df.columns)
            ).first()
        )

    def _shares(self, items: Sequence) -> list[Sequence]:
        chunk_size = max(1, math.ceil(len(items) / self.max_queries))
        return [
            items[start : start + chunk_size]
            for start in range(0, len(items), chunk_size)
        ]

    def _quoted(self, identifier: str) -> str:
        quote = "`" if self.url.startswith(BACKTICK_URL_PREFIXES) else '"'
        return quote + identifier.replace(quote, quote * 2) + quote


def _format_midnight_literal(day: date) -> str:
    """Format the start of ``day`` as a JDBC timestamp escape, which each driver translates to its SQL dialect."""
    return f"{{ts '{day.isoformat()} 00:00:00'}}"
