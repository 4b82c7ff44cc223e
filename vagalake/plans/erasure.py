"""Erasure of candidate data from every layer of the lake, for retention policies and deletion requests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Days, Month
from vagalake.functions.times import date_from_partitions
from vagalake.functions.values import parse_canonical_id, is_true
from vagalake.operators.joins import lookup_join
from vagalake.plans.runs import refresh_month
from vagalake.plans.workspace import RECIPES, Workspace
from vagalake.session import ScratchSpace, run_concurrently
from vagalake.settings import REPORT_MONTH
from vagalake.sources.datasets import CANDIDATE_MONTHS, DAY_COLUMNS, Dataset
from vagalake.sources.files import create_small_df
from vagalake.sources.lake import Lake
from vagalake.sources.rewriting import recover_rewrite, rewrite_days

STORED_DATASETS = (*RECIPES, CANDIDATE_MONTHS)
REPORT_SCHEMA = (
    "layer string, dataset string, partition_date date, rows_before bigint, rows_after bigint, "
    "blanked_entries bigint, changed boolean"
)
# Maximum number of ids to broadcast. Longer lists use a shuffle join with the stored rows.
BROADCAST_IDS = 2_000_000


def erase_candidates(
    spark: SparkSession,
    source_dir: str,
    month: Month = REPORT_MONTH,
    inactive_since: date = date(2023, 1, 1),
) -> DataFrame:
    """Erase candidates who last applied before ``inactive_since``, and report the changes per daily partition.

    This runs on a separate, newly refreshed lake. Use :func:`erase_from_lake` to erase from an existing one.
    """
    workspace = Workspace.open(spark, source_dir).stored()
    refresh_month(workspace, month)
    return erase_from_lake(
        workspace.lake,
        find_inactive_candidates(workspace.table("applies_src"), inactive_since),
    )


def find_inactive_candidates(applies_src: DataFrame, inactive_since: date) -> DataFrame:
    """Return the ``usr_id`` of each candidate whose latest application was before ``inactive_since``."""
    last_apply_dates = applies_src.groupBy("usr_id").agg(
        F.to_date(F.max("apply_datetime")).alias("last_day")
    )
    return last_apply_dates.filter(F.col("last_day") < F.lit(inactive_since)).select(
        "usr_id"
    )


def erase_from_lake(
    lake: Lake, candidates: DataFrame, datasets: Iterable[Dataset] = STORED_DATASETS
) -> DataFrame:
    """Erase any number of ``usr_id`` values from the stored datasets, and report on each daily partition.

    A candidate's rows are deleted. Recruiter searches are kept, with the candidate's user and CV ids set to null.
    Only affected partitions are rewritten. A rerun completes an interrupted erasure, including in rows written since,
    and is otherwise a no-op. No copy of the id list is retained. The sources are not modified, so erase the
    candidates there too before reloading a day.
    """
    ids = candidates.select(F.col("usr_id").cast("bigint").alias("_erased"))
    existing_datasets = [
        dataset for dataset in datasets if lake.folder(dataset).exists()
    ]
    with ScratchSpace() as scratch:
        ids_to_erase = scratch.store(ids.dropna().distinct(), "erased")
        should_broadcast = ids_to_erase.count() <= BROADCAST_IDS
        erase = partial(
            _erase_from_dataset,
            lake,
            F.broadcast(ids_to_erase) if should_broadcast else ids_to_erase,
            should_broadcast,
        )
        reports = run_concurrently(lake.spark, erase, existing_datasets)
    return create_small_df(
        lake.spark, (row for report in reports for row in report), REPORT_SCHEMA
    )


def _erase_from_dataset(
    lake: Lake, listed: DataFrame, is_broadcast: bool, dataset: Dataset
) -> list[tuple]:
    recover_rewrite(lake, dataset)
    has_id_arrays = "usr_ids" in dataset.columns

    def apply_erasure(rows: DataFrame) -> DataFrame:
        retained_df = (
            _redact_search_results(rows, listed)
            if has_id_arrays
            else rows.join(listed, _get_candidate_id(rows) == listed[0], "left_anti")
        )
        # Without a shuffle join, rows are still grouped by day as they were read, so no rebalance is needed.
        return (
            retained_df
            if is_broadcast and not has_id_arrays
            else retained_df.hint("rebalance", *DAY_COLUMNS)
        )

    counts_before = lake.row_counts(dataset)
    daily_references = (
        _find_candidate_references(lake.read(dataset), listed)
        .groupBy(*DAY_COLUMNS)
        .count()
    )
    reference_counts = dict(
        daily_references.select(date_from_partitions(), "count").collect()
    )
    rewrite_days(lake, dataset, Days.of(reference_counts), apply_erasure)
    counts_after = lake.row_counts(dataset)
    redacted_counts = reference_counts if has_id_arrays else {}
    return [
        (
            dataset.layer,
            dataset.name,
            day,
            count,
            counts_after.get(day, 0),
            redacted_counts.get(day, 0),
            day in reference_counts,
        )
        for day, count in counts_before.items()
    ]


def _get_candidate_id(rows: DataFrame) -> Column:
    """Return the candidate id column, or null if there is none. The CV ranks store the id as a string."""
    if "usr_id" in rows.columns:
        return F.col("usr_id")
    return (
        parse_canonical_id(F.col("user_id"))
        if "user_id" in rows.columns
        else F.lit(None).cast("bigint")
    )


def _find_candidate_references(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows that reference an id in ``listed``. Search results yield one row per matching ``_entry``."""
    if "usr_ids" not in rows.columns:
        return rows.join(listed, _get_candidate_id(rows) == listed[0], "left_semi")
    entries = rows.withColumn("_entry", F.explode("usr_ids"))
    return entries.join(
        listed, parse_canonical_id(F.col("_entry")) == listed[0], "left_semi"
    )


def _redact_search_results(searches: DataFrame, listed: DataFrame) -> DataFrame:
    """Null out the user and CV ids of the ``listed`` candidates. Each distinct result array is looked up once."""
    with_join_key = searches.withColumn("_results", F.xxhash64("usr_ids"))
    matches = _find_candidate_references(with_join_key, listed).groupBy("_results")
    joined = lookup_join(
        with_join_key, matches.agg(F.collect_set("_entry").alias("_hits")), ["_results"]
    )

    def redact_entry(entry: Column, index: Column) -> Column:
        return F.when(
            ~is_true(F.array_contains("_hits", F.get("usr_ids", index))), entry
        )

    def redact_array(name: str) -> Column:
        return F.when(F.isnull("_hits"), F.col(name)).otherwise(
            F.transform(name, redact_entry)
        )

    return joined.withColumns(
        {name: redact_array(name) for name in ("usr_ids", "cv_ids")}
    ).select(*searches.columns)
