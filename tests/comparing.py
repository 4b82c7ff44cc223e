"""Helpers for comparing Spark results with a query's reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vagalake.sources.tables import SCHEMAS
from vagalake.specs import build_spec_sql

# These ids have arbitrary values, so only their distinct counts are compared.
NONDETERMINISTIC_ID_COLUMNS = ("aux_id", "request_id")


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql).arrow())


def get_expected_rows(query_name: str, source_dir: str) -> list[dict]:
    return run_sql(build_spec_sql(query_name), source_dir).to_pylist()


def assert_matches_spec(
    df: DataFrame, query_name: str, source_dir: str, *spec_dirs: Path
) -> None:
    assert_same_table(
        df.toArrow(), run_sql(build_spec_sql(query_name, *spec_dirs), source_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    id_columns = [
        name for name in NONDETERMINISTIC_ID_COLUMNS if name in actual.column_names
    ]
    for name in id_columns:
        assert actual[name].null_count == 0
        assert len(actual[name].unique()) == len(expected[name].unique())
    for actual_row, expected_row in zip(
        _sorted_rows(actual.drop(id_columns)), _sorted_rows(expected.drop(id_columns))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sorted_rows(df.toArrow())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple[list, list]:
        keys = [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return [key for key, is_float in zip(keys, float_mask) if not is_float], [
            repr(value) for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
