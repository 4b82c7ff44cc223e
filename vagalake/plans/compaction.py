"""Compaction of the small files that deliveries and streams leave in daily partitions. Row contents are unchanged."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.days import Days
from vagalake.functions.times import date_from_partitions
from vagalake.sources.datasets import DAY_COLUMNS, Dataset
from vagalake.sources.files import create_small_df
from vagalake.sources.lake import Lake, LoadResult
from vagalake.sources.rewriting import recover_rewrite, rewrite_days

ROWS_PER_FILE = 1_000_000
ROWS_PER_TASK = 250_000


def compact_days(
    lake: Lake, dataset: Dataset, days: Days, rows_per_file: int = ROWS_PER_FILE
) -> LoadResult:
    """Rewrite each fragmented partition in ``days`` into the fewest files that ``rows_per_file`` allows.

    Partitions are selected from file listings and footers alone, so a rerun reads no rows and rewrites nothing.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row.")
    recover_rewrite(lake, dataset)
    files = lake.day_files(dataset, days)
    row_counts = lake.row_counts(dataset, days)
    fragmented_days = Days.of(
        day
        for day in row_counts
        if len(files[day]) > math.ceil(row_counts[day] / rows_per_file)
    )
    repartition = partial(
        _repartition_by_file_size,
        rows_per_file,
        get_shuffle_partition_count(
            lake.spark, sum(row_counts[day] for day in fragmented_days)
        ),
    )
    rewrite_days(
        lake,
        dataset,
        fragmented_days,
        lambda stored: stored,
        repartition,
        rows_per_file,
    )
    return LoadResult(dataset, Days.of(row_counts) - fragmented_days, fragmented_days)


def compact_and_report(
    lake: Lake, dataset: Dataset, days: Days, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact ``days`` and report every stored partition's file counts before and after, total and distinct rows."""
    recover_rewrite(lake, dataset)
    files_before = lake.day_files(dataset)
    compacted_days = compact_days(lake, dataset, days, rows_per_file).written
    file_counts = create_small_df(
        lake.spark,
        (
            (day, len(files_before[day]), len(files), day in compacted_days)
            for day, files in lake.day_files(dataset).items()
        ),
        "partition_date date, files_before int, files_after int, compacted boolean",
    )
    stored = lake.read_all_columns(dataset)
    repartitioned = stored.repartition(
        get_shuffle_partition_count(lake.spark, sum(lake.row_counts(dataset).values())),
        *stored.columns,
    )
    distinct_rows = repartitioned.groupBy(*stored.columns).agg(
        F.count("*").alias("_copies")
    )
    counts = F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    return file_counts.join(
        distinct_rows.groupBy(date_from_partitions().alias("partition_date")).agg(
            *counts
        ),
        "partition_date",
    )


def get_shuffle_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for shuffling full rows. Unlike the session setting, it scales with ``rows``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _repartition_by_file_size(
    rows_per_file: int, tasks: int, stored: DataFrame
) -> DataFrame:
    """Repartition each day's rows in file-sized chunks. Rows are numbered by file offset to avoid sorting a day."""
    indexed = stored.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*DAY_COLUMNS).orderBy("_file")
    )
    file_offsets = (
        indexed.groupBy(*DAY_COLUMNS, "_file")
        .count()
        .select("_file", (running_total - F.col("count")).alias("_before"))
    )
    output_file_index = F.floor((F.col("_before") + F.col("_row")) / rows_per_file)
    # Broadcast explicitly: Spark would estimate the offsets' size from the input rows and shuffle those again to join.
    return (
        indexed.join(F.broadcast(file_offsets), "_file")
        .repartition(tasks, *DAY_COLUMNS, output_file_index)
        .select(*stored.columns)
    )
