"""Data lake of Parquet datasets partitioned by year, month and day, with incremental loads by day."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vagalake.days import ALL_DAYS, Days, Month
from vagalake.functions.times import date_from_partitions
from vagalake.sources.datasets import DAY_COLUMNS, Dataset, parse_filter_key
from vagalake.sources.files import (
    PARQUET_FILES,
    Folder,
    list_input_files,
    write_partitions,
)
from vagalake.sources.leases import AccessMode, lease

log = logging.getLogger(__name__)

MONTH_PARTITION_PATTERN = re.compile(r"year=(\d+)/month=(\d+)")
DAY_PARTITION_PATTERN = re.compile(r"(?<=/)year=(\d+)/month=(\d+)/day=(\d+)$")


@dataclass(frozen=True)
class LoadResult:
    """The days skipped and written by a load. Requested days in neither set had no rows."""

    dataset: Dataset
    skipped: Days
    written: Days

    def __str__(self) -> str:
        return f"{self.dataset}: {len(self.written)} days written, {len(self.skipped)} skipped"


class Lake:
    """Reads and writes the datasets under a root directory.

    Each day partition is committed with a single directory rename, so on a file system with atomic renames an
    interrupted job never leaves a partial partition. There is no catalog; the directories are the source of truth.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def folder(self, dataset: Dataset) -> Folder:
        return self.root / str(dataset)

    def read(self, dataset: Dataset, days: Days = ALL_DAYS) -> DataFrame:
        """Read the partitions for ``days`` with the declared schema, regardless of the files' own schemas.

        Only the relevant months are listed, and only the requested days' files are opened. Missing partitions
        and datasets yield no rows.
        """
        return (
            self._months(dataset, days)
            .filter(days.covers(date_from_partitions()))
            .select(*dataset.columns)
        )

    def read_all_columns(
        self, dataset: Dataset, days: Days = ALL_DAYS, day_type: str = "int"
    ) -> DataFrame:
        """Like :meth:`read`, but merge in undeclared columns from any file in the relevant months.

        With ``day_type="string"``, year, month and day keep the formatting of their directory names.
        """
        folder = self.folder(dataset)
        months = self._month_folders(dataset, days)
        schema = StructType(
            [
                field
                for field in StructType.fromDDL(dataset.schema)
                if field.name not in DAY_COLUMNS
            ]
        )
        if self.day_files(dataset, days):
            reader = self.spark.read.options(
                mergeSchema=True, basePath=folder.path, pathGlobFilter=PARQUET_FILES
            )
            for field in reader.parquet(
                *((folder / month).path for month in months)
            ).schema:
                if field.name not in dataset.columns:
                    schema.add(field)
        schema_ddl = ", ".join(
            [schema.toDDL(), *(f"{column} {day_type}" for column in DAY_COLUMNS)]
        )
        return folder.read(schema_ddl, months).filter(
            days.covers(date_from_partitions())
        )

    def day_files(
        self, dataset: Dataset, days: Days = ALL_DAYS
    ) -> dict[date, list[str]]:
        """List data files by day, relative to the dataset, without opening them. Days with no files are omitted."""
        return {
            day: paths
            for day, paths in group_files_by_day(self._months(dataset, days)).items()
            if day in days
        }

    def row_counts(self, dataset: Dataset, days: Days = ALL_DAYS) -> dict[date, int]:
        """Return the row count of each stored day, read from the Parquet footers."""
        counts = self._footer_counts(dataset, self._month_folders(dataset, days))
        return {day: count for day, count in counts.items() if day in days}

    def day_counts(
        self, dataset: Dataset, days: Days = ALL_DAYS, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        """Compute ``row_count`` and any extra aggregates per ``partition_date``."""
        daily_df = (
            self.read(dataset, days)
            .groupBy(*DAY_COLUMNS)
            .agg(F.count("*").alias("row_count"), *extra_aggs)
        )
        return daily_df.select(
            date_from_partitions().alias("partition_date"), "*"
        ).drop(*DAY_COLUMNS)

    def stored_days(self, dataset: Dataset, days: Days = ALL_DAYS) -> Days:
        """Return the ``days`` that have at least one row, ignoring empty directories and temporary files.

        Reads one footer per day, and falls back to the day's other footers only if that file is empty.
        """
        files = self.day_files(dataset, days)
        counts = self._footer_counts(dataset, [paths[0] for paths in files.values()])
        counts |= self._footer_counts(
            dataset, [path for day in files.keys() - counts for path in files[day][1:]]
        )
        return Days.of(counts)

    def missing_days(self, dataset: Dataset, days: Days) -> Days:
        """Return the ``days`` that are not stored, or all of them if the dataset does not exist."""
        return days - self.stored_days(dataset, days)

    def write(
        self,
        dataset: Dataset,
        df: DataFrame,
        replace: bool = True,
        clustered: bool = False,
    ) -> None:
        """Overwrite or append to each day partition in ``df``. Set ``clustered`` if it is already clustered by day.

        Writes the declared columns plus any extra filter key columns. Blocks while a rewrite is publishing to the
        dataset. Concurrent appends are serialized.
        """
        columns = dataset.columns + [
            name for name in df.columns if parse_filter_key(name) is not None
        ]
        output_df = df.select(*columns)
        folder = self.folder(dataset)
        with lease(folder, AccessMode.WRITE if replace else AccessMode.APPEND):
            write_partitions(output_df, folder.path, DAY_COLUMNS, replace, clustered)

    def load(
        self,
        dataset: Dataset,
        build: Callable[[Days], DataFrame],
        days: Days = ALL_DAYS,
        overwrite: bool = False,
        clustered: bool = False,
    ) -> LoadResult:
        """Write the missing ``days``, or all of them with ``overwrite``, in one Spark job.

        ``build`` receives the days to compute; rows for other days are filtered out. Days that produce no rows are
        left untouched, so a missing day is retried on the next run and a source outage can't wipe existing data.
        """
        skipped = Days() if overwrite else self.stored_days(dataset, days)
        written = Days()
        if pending := days - skipped:
            files_before = self.day_files(dataset, pending)
            self.write(
                dataset,
                build(pending).filter(pending.covers(date_from_partitions())),
                clustered=clustered,
            )
            files_after = self.day_files(dataset, pending)
            written = Days.of(
                day for day in files_after if files_after[day] != files_before.get(day)
            )
        result = LoadResult(dataset, skipped, written)
        log.info("%s", result)
        return result

    def _months(self, dataset: Dataset, days: Days) -> DataFrame:
        """Read every month partition that overlaps ``days``."""
        return self.folder(dataset).read(
            dataset.schema, self._month_folders(dataset, days)
        )

    def _month_folders(self, dataset: Dataset, days: Days) -> list[str]:
        return [
            path
            for path in self.folder(dataset).matching("year=*/month=*")
            if _parse_month_partition(path) & days
        ]

    def _footer_counts(self, dataset: Dataset, paths: Sequence[str]) -> dict[date, int]:
        counts = self.folder(dataset).footer_counts(dataset.schema, paths, DAY_COLUMNS)
        return {
            date(*map(int, date_parts)): count for *date_parts, count in counts if count
        }


def group_files_by_day(df: DataFrame) -> dict[date, list[str]]:
    """Group the input files of ``df`` by day partition, as paths relative to the dataset directory."""
    files: dict[date, list[str]] = {}
    for folder, paths in groupby(
        list_input_files(df), lambda path: path.rpartition("/")[0]
    ):
        if match := DAY_PARTITION_PATTERN.search(folder):
            relative_paths = (unquote(path[match.start() :]) for path in paths)
            files.setdefault(date(*map(int, match.groups())), []).extend(relative_paths)
    return files


def _parse_month_partition(month_folder: str) -> Days:
    match = MONTH_PARTITION_PATTERN.fullmatch(month_folder)
    return Month(*map(int, match.groups())).window() if match else Days()
