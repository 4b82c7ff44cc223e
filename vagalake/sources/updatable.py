"""A partitioned Parquet table with idempotent, crash-safe batch updates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.operators.joins import prefilter_by_keys
from vagalake.sources.files import (
    PARQUET_FILES,
    Folder,
    create_empty_df,
    write_partitions,
)

PARTITION_COLUMN = "part"
READY_MARKER = "_ready"

PartitionUpdate = Callable[[], tuple[Sequence[int], DataFrame]]


@dataclass(frozen=True)
class StateLayout:
    """Partitioning of a streaming state table: periods of ``days`` days, each split into ``buckets`` hash buckets.

    A batch reads and writes only the partitions for its timestamps and keys. A table's layout must never change.
    """

    days: int = 1
    buckets: int = 16

    def part(self, timestamp: Column | str, keys: Sequence[str] = ()) -> Column:
        """Compute a row's partition ID as ``period * buckets + bucket``."""
        period = F.floor(F.unix_date(F.to_date(timestamp)) / self.days)
        return (
            period * self.buckets
            + F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(self.buckets))
        ).cast("int")


def get_new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` not in ``stored``, using null-safe equality. Deduplicates before the join."""
    return rows.distinct().subtract(
        prefilter_by_keys(stored.select(*rows.columns), rows, rows.columns)
    )


class UpdatableTable:
    """A table stored under ``<path>/rows/part=<n>``, partitioned by the integer expression ``partition``.

    The cost of a batch depends only on the partitions it touches. A table uses one of two write modes, and both can
    be retried after an interruption without losing or duplicating rows: :meth:`add_missing` appends rows that do not
    exist yet, and :meth:`update` overwrites whole partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition = partition.cast("int")
        root = Folder(spark, path)
        self._rows = root / "rows"
        self._staged = root / "staged"
        self._done = root / "done"

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions."""
        existing = set(self.stored_parts())
        paths = [
            f"{PARTITION_COLUMN}={part}"
            for part in sorted(
                existing if parts is None else existing.intersection(parts)
            )
        ]
        return self._rows.read(f"{self.schema}, {PARTITION_COLUMN} int", paths).drop(
            PARTITION_COLUMN
        )

    def stored_parts(self) -> list[int]:
        """Return the sorted IDs of the existing partitions."""
        return sorted(
            int(name.removeprefix(f"{PARTITION_COLUMN}="))
            for name in self._rows.matching(f"{PARTITION_COLUMN}=*")
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted IDs of the partitions that ``rows`` map to."""
        return sorted(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )

    def add_missing(self, rows: DataFrame, **metadata: object) -> None:
        """Append the distinct ``rows`` that are not stored yet.

        ``metadata`` sets literal values for extra columns, which are ignored during deduplication.
        """
        if parts := self.parts_of(rows):
            extra_columns = {name: F.lit(value) for name, value in metadata.items()} | {
                PARTITION_COLUMN: self.partition
            }
            new_df = get_new_rows(rows, self.read(parts)).withColumns(extra_columns)
            write_partitions(new_df, self._rows.path, [PARTITION_COLUMN], replace=False)

    def update(
        self, batch: str, build_update: PartitionUpdate, clustered: bool = False
    ) -> bool:
        """Apply a named batch and return True, or return False if it was already applied.

        ``build_update`` returns the partitions to overwrite and their full new contents, and may read the table. The
        rows are written once to staging, under the names of the files they replace, and marked ready. Each file is
        then renamed into place, so the next call can finish an interrupted commit. Set ``clustered`` if the rows are
        already clustered by partition.
        """
        for marker in self._staged.matching(f"*/{READY_MARKER}/*"):
            attempt, _, pending_batch = marker.split("/")
            if not (self._done / pending_batch).exists():
                self._publish(self._staged / attempt, pending_batch)
        if (self._done / batch).exists():
            return False

        parts, rows = build_update()
        output_df = rows.withColumn(PARTITION_COLUMN, self.partition)
        with self._staged.temporary() as staging:
            write_partitions(
                output_df,
                staging.path,
                [PARTITION_COLUMN],
                replace=False,
                clustered=clustered,
            )
            self._number_files(staging, parts)
            (staging / READY_MARKER / batch).create()
            self._publish(staging, batch)
        return True

    def _number_files(self, staging: Folder, parts: Sequence[int]) -> None:
        """Number each partition's staged files from 0, and stage an empty file to overwrite each surplus stored file."""
        staged_files = set()
        for folder, names in groupby(
            staging.matching(f"{PARTITION_COLUMN}=*/{PARQUET_FILES}"),
            lambda name: name.split("/")[0],
        ):
            for index, name in enumerate(names):
                staged_files.add(new_name := f"{folder}/{index}.parquet")
                staging.move(name, staging, new_name)
        existing_files = {
            name
            for part in parts
            for name in self._rows.matching(
                f"{PARTITION_COLUMN}={part}/{PARQUET_FILES}"
            )
        }
        for name in existing_files - staged_files:
            with staging.temporary() as temp_dir:
                create_empty_df(self.spark, self.schema).write.parquet(temp_dir.path)
                temp_dir.move(temp_dir.matching(PARQUET_FILES)[0], staging, name)

    def _publish(self, staging: Folder, batch: str) -> None:
        for name in staging.matching(f"{PARTITION_COLUMN}=*/{PARQUET_FILES}"):
            staging.move(name, self._rows, name)
        (self._done / batch).create()
