"""Directory listings and partitioned writes on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Excludes non-data files left by other tools, such as ``part-0.parquet.tmp``.
PARQUET_FILES = "*.parquet"

# The writer option for the output file name prefix, and the prefix that marks a partition overwrite.
FILE_PREFIX = "mapreduce.output.basename"
WHOLE_PARTITION = "part-whole"

# Enable aggregate pushdown so that Spark computes counts from Parquet footers alone.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Folder:
    """A directory on a Hadoop file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve(self.path)
        return fs.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        fs, path = self._resolve(f"{self.path}/{name}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file via a temporary file and a rename, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        fs, path = self._resolve(f"{self.path}/{temp_name}")
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory and delete it on exit, unless the block raises."""
        temp_dir = self / uuid.uuid4().hex
        yield temp_dir
        fs, path = self._resolve(temp_dir.path)
        fs.delete(path, True)

    @contextmanager
    def holding(self, rows: DataFrame, partition_by: Sequence[str]) -> Iterator[Folder]:
        """Overwrite this directory with ``rows``, yield it, and delete it on exit, unless the block raises."""
        rows.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", list(partition_by)
        )
        yield self
        fs, path = self._resolve(self.path)
        fs.delete(path, True)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        if (statuses := self._statuses(pattern)) is None:
            return []
        paths = _java_array_to_strings(
            self.spark,
            _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                statuses
            ),
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def write_times(self, pattern: str) -> dict[str, float]:
        """Return modification times for a small set of matching files, in epoch seconds (file system clock)."""
        statuses = self._statuses(pattern) or ()
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read(self, schema: str, partitions: Sequence[str]) -> DataFrame:
        """Read the given Parquet partition directories. Schema columns missing from a file are read as null."""
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, pathGlobFilter=PARQUET_FILES
        )
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

    def footer_counts(
        self, schema: str, relative_paths: Sequence[str], partition_by: Sequence[str]
    ) -> list[Row]:
        """Count rows per partition from Parquet footers only, leaving this session's configuration unchanged."""
        if not relative_paths:
            return []
        sc = self.spark.sparkContext
        session = SparkSession(sc, self.spark._jsparkSession.cloneSession())
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism
        }
        for key, value in (FOOTER_SETTINGS | listing_settings).items():
            session.conf.set(key, value)
        return (
            Folder(session, self.path)
            .read(schema, relative_paths)
            .groupBy(*partition_by)
            .count()
            .collect()
        )

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file or subdirectory into ``target`` with a single rename, overwriting any existing file."""
        fs, source = self._resolve(f"{self.path}/{name}")
        _, destination = self._resolve(f"{target.path}/{new_name}")
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            sc = self.spark.sparkContext
            hadoop = sc._jvm.org.apache.hadoop.fs
            options = sc._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                source, destination, options
            )

    def resolved(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        return self._resolve(self.path)

    def _statuses(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}])", r"\\\1", self.path)
        fs, glob = self._resolve(f"{escaped_path}/{pattern}")
        return fs.globStatus(glob)

    def _resolve(self, path_str: str):
        sc = self.spark.sparkContext
        path = _get_java_class(self.spark, "org.apache.hadoop.fs.Path")(path_str)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, name: str):
    """Look up a Java class by fully qualified name, using one Py4J call instead of one per package."""
    return getattr(spark._jvm, name)


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, transferring it as one string to avoid per-element Py4J calls."""
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString("\n")
        .splitlines()
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the DataFrame's input file paths, sorted."""
    return sorted(_java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles()))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. a few rows per day) via a JSON literal, to avoid starting a Python worker."""
    columns = StructType.fromDDL(schema).names
    payload = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), f"array<struct<{schema}>>"))
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    replace: bool = True,
    clustered: bool = False,
) -> None:
    """Write partitioned Parquet using dynamic partition overwrite, or append if ``replace`` is false.

    Spark stages an overwrite and renames it into place once the job succeeds; other partitions are left unchanged.
    Rows are rebalanced so that small partitions get one file and large ones are split across tasks. Set ``clustered``
    to skip that shuffle when the input files are already partitioned the same way. The file name prefix records
    whether the write was an overwrite, which lets a pending rewrite detect that it is stale.
    """
    writer = (
        rows if clustered else rows.hint("rebalance", *partition_by)
    ).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").option(
        FILE_PREFIX, WHOLE_PARTITION if replace else "part"
    )
    writer.parquet(path, "overwrite" if replace else "append")
