"""Utilities for splitting oversized buckets and processing all rows of a bucket in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagalake.llm.words import run_starts
from vagalake.llm.workers import Batches, map_batches
from vagalake.operators.joins import lookup_join
from vagalake.session import write_scratch


def split_oversized_buckets(
    df: DataFrame,
    max_rows: int,
    split_func: Callable[[DataFrame, int], DataFrame],
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Split buckets iteratively until no ``bucket`` has more than ``max_rows`` rows.

    ``split_func`` receives the rows of the oversized buckets, joined with the per-bucket ``agg_exprs``, and the 1-based
    split depth. It must assign them to finer buckets so that rows that need to be compared still share a bucket.
    """
    completed_dfs: list[DataFrame] = []
    while True:
        bucket_stats = df.groupBy("bucket").agg(
            F.count("*").alias("_entries"), *agg_exprs
        )
        oversized = write_scratch(
            bucket_stats.filter(F.col("_entries") > max_rows).drop("_entries"),
            "crowded",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, df)
        completed_dfs.append(
            lookup_join(df, oversized.select("bucket"), ["bucket"], "left_anti")
        )
        df = write_scratch(
            split_func(
                lookup_join(df, oversized, ["bucket"], "inner"), len(completed_dfs)
            ),
            "split",
        )


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    min_batch_rows: int = 0,
) -> DataFrame:
    """Apply ``func`` to batches of complete buckets, sorted by ``bucket``. Small buckets are batched together.

    Each task buffers roughly ``min_batch_rows`` rows per call, if that many are available.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_bucket(batches, min_batch_rows):
            yield from func(batch)

    return map_batches(
        df.repartition("bucket").sortWithinPartitions("bucket"),
        process_partition,
        schema,
    )


def _rebatch_by_bucket(
    batches: Batches, min_batch_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_batch_rows:
            rows = pa.concat_batches(buffer)
            last_bucket_start = run_starts(rows["bucket"].to_numpy())[-1]
            buffer = [rows[last_bucket_start:]]
            if last_bucket_start:
                yield rows[:last_bucket_start]
    if buffer:
        yield pa.concat_batches(buffer)
