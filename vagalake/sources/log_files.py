"""Request log ingestion: valid records go to the day-partitioned log and invalid records are quarantined."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.channels import status_class
from vagalake.functions.json_text import is_json_object
from vagalake.functions.times import lake_day, parse_iso_instant
from vagalake.functions.values import checksum, case_when
from vagalake.session import persisted
from vagalake.sources.datasets import DAY_COLUMNS, Dataset
from vagalake.sources.files import PARQUET_FILES, Folder
from vagalake.sources.leases import AccessMode, lease
from vagalake.sources.tables import SCHEMAS

OK = "ok"
RECORD_SCHEMA = f"{SCHEMAS['request_logs']}, unreadable_line string"
INGEST_SUMMARY_SCHEMA = (
    "year string, month string, engine string, verdict string, row_count bigint"
)

# The ingested log as a dataset in a lake rooted at the source directory, for jobs such as compaction.
LANDED_LOG = Dataset(
    ".", "request_logs.parquet", "log_ts", "requests", SCHEMAS["request_logs"]
)


def read_log_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read JSON Lines logs as string columns, keeping null and empty distinct. Corrupt lines are preserved verbatim."""
    return spark.read.schema(RECORD_SCHEMA).json(
        input_path, columnNameOfCorruptRecord="unreadable_line"
    )


def verdict() -> Column:
    """Return a log record's first validation error, or ``ok``. A missing body is valid."""
    has_invalid_body = ~is_json_object(F.col("request_body")) | ~is_json_object(
        F.col("response_body_custom")
    )
    validation_rules = [
        (F.col("unreadable_line").isNotNull(), "bad_line"),
        (lake_day().isNull(), "bad_day"),
        (parse_iso_instant(F.col("log_ts")).isNull(), "bad_timestamp"),
        (status_class(F.col("status")).isNull(), "bad_status"),
        (has_invalid_body, "bad_json"),
    ]
    return case_when(validation_rules, OK)


def land_log_files(
    spark: SparkSession, input_path: str, target_dir: str, delivery: str
) -> DataFrame:
    """Validate and ingest a delivery, and return the written row counts by month, engine and verdict.

    Valid records are appended to their day partitions in ``<target_dir>/request_logs.parquet``, which downstream
    loads read. Invalid records are written unchanged, with their verdict, to ``<target_dir>/quarantine``.

    Ingestion is idempotent: valid records are staged, a receipt is committed, and only then are the files moved into
    place. A rerun, including after an interruption, adds only the missing files. Reusing the name of a committed
    delivery for different records is rejected.
    """
    if not re.fullmatch(r"\w[\w.-]*", delivery):
        raise ValueError(
            f"A delivery is named with letters, digits, dots and dashes only, not {delivery!r}."
        )
    target = Folder(spark, target_dir)
    delivery_dir = target / "deliveries" / delivery
    with persisted(
        read_log_files(spark, input_path).withColumn("verdict", verdict())
    ) as df:
        content_checksum = str(df.agg(checksum(df.columns)).first()[0])
        if not (delivery_dir / "receipt").exists():
            counts_df = _stage_and_quarantine(
                df,
                delivery_dir / "records",
                target / "quarantine" / f"delivery={delivery}",
            )
            counts_df.write.parquet((delivery_dir / "draft").path, mode="overwrite")
            (delivery_dir / "draft" / f"_content_{content_checksum}").create()
            delivery_dir.move("draft", delivery_dir, "receipt")
    if not (delivery_dir / "receipt" / f"_content_{content_checksum}").exists():
        raise ValueError(
            f"The delivery {delivery!r} was landed with other records; give these a new name."
        )

    if staged_files := (delivery_dir / "records").matching(
        f"year=*/month=*/day=*/{PARQUET_FILES}"
    ):
        with lease(target / LANDED_LOG.name, AccessMode.WRITE) as write_lease:
            for path in staged_files:
                write_lease.confirm()
                (delivery_dir / "records").move(path, target / LANDED_LOG.name, path)
    return spark.read.schema(INGEST_SUMMARY_SCHEMA).parquet(
        (delivery_dir / "receipt").path
    )


def _stage_and_quarantine(
    df: DataFrame, staging: Folder, quarantine: Folder
) -> DataFrame:
    is_valid = F.col("verdict") == OK
    valid_df = (
        df.filter(is_valid)
        .drop("verdict", "unreadable_line")
        .hint("rebalance", *DAY_COLUMNS)
    )
    valid_df.write.option("partitionOverwriteMode", "static").parquet(
        staging.path, "overwrite", list(DAY_COLUMNS)
    )
    df.filter(~is_valid).hint("rebalance").write.parquet(quarantine.path, "overwrite")

    staged_df = staging.read(
        SCHEMAS["request_logs"], staging.matching("year=*")
    ).withColumn("verdict", F.lit(OK))
    quarantined_df = df.sparkSession.read.schema(df.schema).parquet(quarantine.path)
    written_df = staged_df.unionByName(quarantined_df, allowMissingColumns=True)
    return written_df.groupBy("year", "month", "engine", "verdict").agg(
        F.count("*").alias("row_count")
    )
