"""Upserts that keep the latest version of each application, since the warehouse resends some with updated values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.values import checksum, nan_to_null
from vagalake.operators.ordered import first_per_key
from vagalake.session import new_scratch_path
from vagalake.sources.files import Folder
from vagalake.sources.tables import SCHEMAS, Sources
from vagalake.sources.updatable import PARTITION_COLUMN, UpdatableTable

CURRENT_SCHEMA = f"{SCHEMAS['applies_src']}, apply_date date"

# The row that sorts highest on these columns is current. All columns are included, so arrival order never breaks ties.
VERSION_ORDER_COLUMNS = (
    "loaded_at",
    "apply_datetime",
    "usr_id",
    "vag_id",
    "origin_id",
    "device_id",
    "plan_key",
    "score",
)

# Ids increase over time, so partitioning by blocks of consecutive ids limits a batch to a few partitions.
ROWS_PER_BLOCK = 2**22
MIN_BLOCKS = 16
MAX_PARTITIONS = 2**16


def get_latest_versions(applies_src: DataFrame) -> DataFrame:
    """Return the latest version of each application, with its ``apply_date``."""
    cleaned = applies_src.withColumn("score", nan_to_null(F.col("score")))
    return _get_latest_per_key(cleaned, "apply_id").withColumn(
        "apply_date", F.to_date("apply_datetime")
    )


def _get_latest_per_key(versions: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(
        versions, keys, [F.desc_nulls_last(name) for name in VERSION_ORDER_COLUMNS]
    )


def get_current_applies_table(
    spark: SparkSession, table_dir: str, ids_per_block: int = ROWS_PER_BLOCK
) -> UpdatableTable:
    """Return the current applications table. It is partitioned by id, so a date change never moves a row.

    ``ids_per_block`` applies only to a new table; an existing table keeps its original block size.
    """
    layout_dir = Folder(spark, table_dir) / "ids-per-block"
    if not layout_dir.matching("*"):
        (layout_dir / str(ids_per_block)).create()
    block = F.floor(F.col("apply_id") / int(layout_dir.matching("*")[0]))
    return UpdatableTable(
        spark, table_dir, CURRENT_SCHEMA, F.pmod(block, F.lit(MAX_PARTITIONS))
    )


def estimate_ids_per_block(applies_src: DataFrame) -> int:
    """Estimate a block size giving about one file per block and at least ``MIN_BLOCKS``, ignoring outlier ids."""
    row_count, id_bounds = applies_src.agg(
        F.count("*"), F.percentile_approx("apply_id", [0.01, 0.99])
    ).first()
    return (
        (id_bounds[1] - id_bounds[0]) // max(MIN_BLOCKS, row_count // ROWS_PER_BLOCK)
        + 1
        if id_bounds
        else ROWS_PER_BLOCK
    )


def merge_batch(table: UpdatableTable, batch_name: str, batch: DataFrame) -> bool:
    """Upsert a batch of warehouse rows unless ``batch_name`` was already merged, and return whether it was new.

    The batch is deduplicated first, leaving at most two rows per id after the union. The stored rows are then shuffled
    only once: range partitioning by id serves both to select the latest version and to write the partitions.
    """

    def build_update() -> tuple[list[int], DataFrame]:
        partitions = table.parts_of(batch)
        versions = (
            table.read(partitions)
            .unionByName(get_latest_versions(batch))
            .withColumn(PARTITION_COLUMN, table.partition)
        )
        return partitions, _get_latest_per_key(
            versions.repartitionByRange(PARTITION_COLUMN, "apply_id"),
            PARTITION_COLUMN,
            "apply_id",
        )

    return table.update(batch_name, build_update, clustered=True)


def upsert_applies(
    spark: SparkSession, source_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert the source rows into the current applications table, in one batch per quarter of ``loaded_at``.

    A batch is named after its quarter and a checksum of its rows, so a restart skips completed quarters and
    reprocesses any whose data has changed.
    """
    sources = Sources(spark, source_dir)
    applies = sources.table("applies_src")
    table = get_current_applies_table(
        spark,
        table_dir or new_scratch_path(spark, "current-applies"),
        estimate_ids_per_block(applies),
    )
    quarters = applies.groupBy(F.year("loaded_at"), F.quarter("loaded_at")).agg(
        checksum(applies.columns)
    )
    for year, quarter, batch_checksum in sorted(quarters.collect()):
        batch = sources.timed(
            "applies_src", "loaded_at", Month(year, 3 * quarter).window(months_back=2)
        )
        merge_batch(table, f"{year}-q{quarter}-{batch_checksum}", batch)
    return table.read()
