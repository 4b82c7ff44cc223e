"""Pre-load referential integrity audit, since lookup joins silently drop rows or produce nulls for invalid keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.sources.files import create_small_df
from vagalake.sources.tables import Sources

# Fact table -> {foreign key column: referenced "table.column"}.
FOREIGN_KEYS = {
    "applies_src": {
        "origin_id": "dim_origin.origin_id",
        "plan_key": "plan_history.plan_key",
        "vag_id": "postings_src.vag_id",
    },
    "attempts_src": {
        "origin_id": "dim_origin.origin_id",
        "plan_key": "plan_history.plan_key",
    },
    "contacts_src": {
        "contact_type_key": "dim_contact_type.contact_type_key",
        "date_key": "dim_date.date_key",
        "usr_id": "subscription_history.usr_id",
    },
    "postings_src": {"attendant_key": "dim_attendant.attendant_key"},
    "active_jobs_src": {
        "snapshot_date_key": "dim_date.date_key",
        "attendant_key": "dim_attendant.attendant_key",
    },
    "subscription_history": {"plan_id": "plan_history.plan_id"},
}


def audit_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, null keys, orphan rows, orphan keys and duplicate rows per fact table and foreign key."""
    sources = Sources(spark, source_dir)
    targets = sorted(
        {target for keys in FOREIGN_KEYS.values() for target in keys.values()}
    )
    referenced_df = reduce(
        DataFrame.union, (_read_referenced_keys(sources, target) for target in targets)
    ).distinct()
    foreign_keys_df = reduce(
        DataFrame.union, (_read_foreign_keys(sources, table) for table in FOREIGN_KEYS)
    )

    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()
    return (
        foreign_keys_df.groupBy("source_table", "key_column", "target", "key")
        .agg(F.sum("rows").alias("rows"), F.sum("repeats").alias("repeats"))
        .join(referenced_df.withColumn("known", F.lit(True)), ["target", "key"], "left")
        .groupBy("source_table", "key_column")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).alias(
                "null_keys"
            ),
            F.sum(F.when(is_orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.sum("repeats").alias("repeated_rows"),
        )
    )


def _read_referenced_keys(sources: Sources, target: str) -> DataFrame:
    table, column = target.split(".")
    return sources.table(table).select(
        F.lit(target).alias("target"), F.col(column).alias("key")
    )


def _read_foreign_keys(sources: Sources, table: str) -> DataFrame:
    """Unpivot each distinct row's foreign keys, with its row and duplicate counts.

    A zero-count placeholder row ensures that empty tables still appear in the audit.
    """
    fact_df = sources.table(table)
    counts_df = fact_df.groupBy(*fact_df.columns).agg(
        F.count("*").alias("rows"), (F.count("*") - 1).alias("repeats")
    )
    placeholder_df = create_small_df(
        sources.spark, [(0, 0)], "rows bigint, repeats bigint"
    )
    key_structs = (
        F.struct(
            F.lit(column).alias("key_column"),
            F.lit(target).alias("target"),
            F.col(column).alias("key"),
        )
        for column, target in FOREIGN_KEYS[table].items()
    )
    return counts_df.unionByName(placeholder_df, allowMissingColumns=True).select(
        F.lit(table).alias("source_table"),
        F.inline(F.array(*key_structs)),
        "rows",
        "repeats",
    )
