"""Helpers for reading source tables as file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vagalake.session import persisted
from vagalake.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession, table_name: str, feed_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in ``feed_dir`` as a stream, using the source table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir`` and resumes from there.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query stops once it has caught up.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def create_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each cached micro-batch and its ID (stable across replays)."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as cached_df:
            process_batch(cached_df, batch_id)

    return stream.writeStream.foreachBatch(process_cached_batch)
