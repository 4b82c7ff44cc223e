"""Schema evolution for the enriched layer: add a column per search filter key, without a code change or a reload."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, ONE_DAY, Days
from vagalake.functions.times import date_from_partitions
from vagalake.operators.summaries import union_labelled
from vagalake.plans.workspace import Workspace, resolve_datasets
from vagalake.settings import DEFAULT_SETTINGS
from vagalake.sources.datasets import (
    ENRICHED_CV_SEARCHES,
    ENRICHED_JOB_SEARCHES,
    parse_filter_key,
)

# Maps each search type to its enriched dataset and searcher id column.
SEARCH_TYPES = {
    "jobs": (ENRICHED_JOB_SEARCHES, "usr_id"),
    "cvs": (ENRICHED_CV_SEARCHES, "emp_id"),
}
FILTER_ENTRY_SCHEMA = "struct<filter_key: string, filter_value: string, added_in: int>"


def evolve_filter_columns(
    spark: SparkSession, source_dir: str, second_run_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Load a new lake in two runs and return the added filter columns' values, with the run that added each column.

    Both runs enable ``every_filter_key``. The first loads the days before ``second_run_from``, and the second
    loads the remaining days. A search with no value in any added column yields one row with null filter fields.
    """
    workspace = Workspace.open(
        spark, source_dir, settings=replace(DEFAULT_SETTINGS, every_filter_key=True)
    ).stored()
    search_datasets = resolve_datasets(
        dataset.name for dataset, _ in SEARCH_TYPES.values()
    )
    added_in_run: dict[str, dict[str, int]] = {
        search_type: {} for search_type in SEARCH_TYPES
    }
    for run, days in enumerate(
        [Days.between(date.min, second_run_from - ONE_DAY), ALL_DAYS], 1
    ):
        workspace.load_layers(dict.fromkeys(search_datasets, days))
        stored_dfs = {
            search_type: workspace.lake.read_all_columns(dataset)
            for search_type, (dataset, _) in SEARCH_TYPES.items()
        }
        for search_type, df in stored_dfs.items():
            added_in_run[search_type] = {
                name: run for name in df.columns if parse_filter_key(name) is not None
            } | added_in_run[search_type]
    return union_labelled(
        "side",
        {
            search_type: _explode_added_filters(
                stored_dfs[search_type],
                SEARCH_TYPES[search_type][1],
                added_in_run[search_type],
            )
            for search_type in SEARCH_TYPES
        },
    )


def _explode_added_filters(
    searches: DataFrame, searcher_id_column: str, added_in_run: dict[str, int]
) -> DataFrame:
    entries = [
        F.struct(F.lit(parse_filter_key(name)), name, F.lit(run)).cast(
            FILTER_ENTRY_SCHEMA
        )
        for name, run in added_in_run.items()
    ]
    entry_array = F.array(*entries).cast(f"array<{FILTER_ENTRY_SCHEMA}>")
    return searches.select(
        date_from_partitions().alias("partition_date"),
        "search_datetime",
        F.col(searcher_id_column).alias("searcher_id"),
        F.inline_outer(
            F.filter(entry_array, lambda entry: entry.filter_value.isNotNull())
        ),
    )
