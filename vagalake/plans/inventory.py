"""Lake inventory: stored partitions, row counts, missing partitions and partitions that are stale against their input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days, Month
from vagalake.functions.json_text import parse_top_level_values
from vagalake.functions.times import date_from_partitions
from vagalake.functions.values import checksum
from vagalake.operators.summaries import union_labelled
from vagalake.plans.workspace import Workspace
from vagalake.session import run_concurrently
from vagalake.settings import HISTORY_WINDOW, KEYWORD_WINDOW, REPORT_MONTH
from vagalake.sources import datasets
from vagalake.sources.datasets import GENERATED_IDS, Dataset
from vagalake.sources.files import create_small_df
from vagalake.sources.lake import Lake

ROUTINE_DATASETS = (
    datasets.RAW_APPLIES,
    datasets.RAW_CONTACTS,
    datasets.RAW_SERVICE_HEALTH,
)
ON_DEMAND_DATASETS = (datasets.RAW_STANDOUT,)


def get_stored_row_counts(lake: Lake, target_datasets: Iterable[Dataset]) -> DataFrame:
    """Return ``row_count`` per layer, dataset and partition date, read from the file footers."""
    target_datasets = list(target_datasets)
    counts = zip(
        target_datasets, run_concurrently(lake.spark, lake.row_counts, target_datasets)
    )
    rows = [
        (dataset.layer, dataset.name, day, count)
        for dataset, by_day in counts
        for day, count in by_day.items()
    ]
    return create_small_df(
        lake.spark,
        rows,
        "layer string, dataset string, partition_date date, row_count bigint",
    )


def check_day_completeness(
    lake: Lake, target_datasets: Iterable[Dataset], days: Days
) -> DataFrame:
    """Report whether each dataset has a partition for each of ``days``, and how many are missing."""

    def check_dataset(dataset: Dataset) -> DataFrame:
        missing_days = lake.missing_days(dataset, days)
        return days.as_frame(lake.spark, "partition_date").select(
            F.lit(dataset.name).alias("dataset"),
            "partition_date",
            (~missing_days.covers(F.col("partition_date"))).alias("present"),
            F.lit(len(missing_days)).alias("missing_days"),
        )

    return reduce(DataFrame.union, map(check_dataset, target_datasets))


def check_day_drift(
    workspace: Workspace,
    dataset: Dataset,
    days: Days = ALL_DAYS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compare each stored partition's ``row_count`` with the ``current_rows`` that a reload would produce.

    Loads skip existing partitions, which therefore miss late-arriving rows and corrections to origins, plans and
    subscriptions. A partition is ``stale`` if any of its values would change. ``extra_aggs`` are additional
    aggregations over the stored rows.
    """
    stored_stats = workspace.lake.day_counts(
        dataset, days, [*extra_aggs, _checksum(dataset).alias("stored_sum")]
    )
    current_stats = (
        workspace.build(dataset, days)
        .groupBy(date_from_partitions().alias("partition_date"))
        .agg(
            F.count("*").alias("current_rows"), _checksum(dataset).alias("current_sum")
        )
    )
    return (
        stored_stats.join(current_stats, "partition_date", "left")
        .fillna(0, ["current_rows"])
        .withColumn("stale", ~F.col("stored_sum").eqNullSafe(F.col("current_sum")))
        .drop("stored_sum", "current_sum")
    )


def _checksum(dataset: Dataset) -> Column:
    return checksum(name for name in dataset.columns if name not in GENERATED_IDS)


def profile_filter_keys(searches: DataFrame, declared_keys: Sequence[str]) -> DataFrame:
    """Profile each top-level key of ``filters``: search count, null count, date range and whether it is declared."""
    filter_entry = F.explode(parse_top_level_values(F.col("filters"))).alias(
        "filter_key", "value"
    )
    return (
        searches.select(date_from_partitions().alias("lake_day"), filter_entry)
        .groupBy("filter_key")
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("lake_day").alias("first_day"),
            F.max("lake_day").alias("last_day"),
        )
        .withColumn("declared", F.col("filter_key").isin(list(declared_keys)))
    )


def partition_status(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Check which daily partitions of a report's three-year history are present, before running the report.

    Without ``lake_dir``, checks a new lake holding the routinely loaded datasets, which exclude the CV ranks.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir).stored(ROUTINE_DATASETS)
    return check_day_completeness(
        workspace.lake,
        ROUTINE_DATASETS + ON_DEMAND_DATASETS,
        month.window(*HISTORY_WINDOW),
    )


def read_dates(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    one_day: date = date(2024, 3, 4),
    many_days: Days = REPORT_MONTH.window(*KEYWORD_WINDOW),
) -> DataFrame:
    """Read stored job searches with both access patterns that jobs use, labelled by ``request``.

    ``one_day`` reads a whole daily partition, as enrichment does. ``many_days`` reads the rows whose partition date
    and search date are both in a set of days, as reports do.
    """
    dataset = datasets.RAW_JOB_SEARCHES
    workspace = Workspace.open(spark, source_dir, lake_dir).stored([dataset])
    dfs = {
        "one_day": workspace.read(dataset, Days.of([one_day])),
        "many_days": workspace.read_dated(dataset, many_days),
    }
    columns = [
        date_from_partitions().alias("partition_date"),
        "search_date",
        "search_datetime",
        "usr_id",
        "keywords",
    ]
    return union_labelled("request", dfs).select("request", *columns)


def discover_filter_keys(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile the filter keys observed in searches, to identify candidate columns for the enriched layer."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    job_key_stats = profile_filter_keys(
        workspace.read(datasets.RAW_JOB_SEARCHES), datasets.JOB_FILTER_KEYS
    )
    cv_key_stats = profile_filter_keys(
        workspace.read(datasets.RAW_CV_SEARCHES), datasets.CV_FILTER_KEYS
    )
    return union_labelled("side", {"jobs": job_key_stats, "cvs": cv_key_stats})
