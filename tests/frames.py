"""DataFrame test helpers. Data goes through Arrow so timestamps keep their wall-clock value in any time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def evaluate(
    spark: SparkSession, function: Callable[..., Column], inputs: Iterable, *types: str
) -> list:
    """Evaluate a column function on each input. Inputs are single values, or tuples if several ``types`` are given."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(types or ["string"])
    )
    df = create_df(
        spark, [value if len(types) > 1 else (value,) for value in inputs], schema
    )
    return df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def assert_evaluates_to(
    spark: SparkSession, function: Callable[..., Column], cases: dict, *types: str
) -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, *types))) == cases


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL config. It is unset on exit, so only use keys the test session leaves at their default."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
