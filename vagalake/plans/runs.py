"""Entry points that load the lake: the monthly refresh, and the reload or repair of a date range."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vagalake.days import Days, Month
from vagalake.plans.inventory import check_day_drift, get_stored_row_counts
from vagalake.plans.workspace import Workspace, resolve_datasets, sort_by_dependency
from vagalake.settings import (
    DEFAULT_SETTINGS,
    HISTORY_WINDOW,
    REPORT_MONTH,
    REPORT_WINDOW,
    LoadSettings,
)
from vagalake.sources import datasets
from vagalake.sources.lake import LoadResult

# Applications and contacts are retained for three years, since a contact may match a much older application.
HISTORY_DATASETS = (
    datasets.RAW_APPLIES,
    datasets.RAW_CONTACTS,
    datasets.ENRICHED_APPLIES,
    datasets.ENRICHED_CONTACTS,
)
REPORT_DATASETS = (
    datasets.RAW_SERVICE_HEALTH,
    datasets.RAW_JOB_SEARCHES,
    datasets.RAW_CV_SEARCHES,
    datasets.ENRICHED_JOB_SEARCHES,
    datasets.ENRICHED_CV_SEARCHES,
    datasets.CONTACTS_APPLIES,
)

DEFAULT_RELOAD_DATASETS = (
    "applies",
    "apply-attempts",
    "contacts",
    "job-postings",
    "active-jobs",
    "job-organic-logged-searches",
    "cv-organic-logged-searches",
)
DEFAULT_RELOAD_RANGES = (
    Days.between(date(2023, 9, 25), date(2023, 10, 10)),
    Month(2023, 10).window(),
)


def refresh_month(
    workspace: Workspace, month: Month, overwrite: bool = False
) -> list[LoadResult]:
    """Load, enrich and merge all inputs of a monthly report; return the days skipped and written per dataset.

    Existing partitions are skipped unless ``overwrite``, so rerunning after an interruption loads only what is missing.
    """
    days_by_dataset = dict.fromkeys(HISTORY_DATASETS, month.window(*HISTORY_WINDOW))
    days_by_dataset |= dict.fromkeys(REPORT_DATASETS, month.window(*REPORT_WINDOW))
    return workspace.load_layers(days_by_dataset, overwrite)


def reload_days(
    workspace: Workspace, names: Iterable[str], days: Days, overwrite: bool = True
) -> list[LoadResult]:
    """Reload the named datasets for ``days``: raw datasets from their sources, derived datasets from the lake."""
    return workspace.load_layers(
        dict.fromkeys(resolve_datasets(names), days), overwrite
    )


def repair_days(
    workspace: Workspace, names: Iterable[str], days: Days
) -> list[LoadResult]:
    """Overwrite only the partitions of the named datasets that are stale against their current input.

    Each dataset is checked after its inputs have been repaired, so a change propagates to exactly the layers it
    affects. No intermediate state is kept, so an interrupted repair can simply be rerun.
    """
    results = []
    for dataset in sort_by_dependency(
        ds for ds in resolve_datasets(names) if workspace.lake.folder(ds).exists()
    ):
        drift_rows = (
            check_day_drift(workspace, dataset, days)
            .select("partition_date", "stale")
            .collect()
        )
        stale_days = Days.of(day for day, is_stale in drift_rows if is_stale)
        written_days = workspace.load(dataset, stale_days, overwrite=True).written
        results.append(
            LoadResult(
                dataset,
                Days.of(day for day, _ in drift_rows) - written_days,
                written_days,
            )
        )
    return results


def run_monthly_refresh(
    spark: SparkSession,
    source_dir: str,
    year: int = REPORT_MONTH.year,
    month: int = REPORT_MONTH.month,
    lake_dir: str | None = None,
    overwrite: bool = False,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh a lake (a new one by default) for a report month; return row counts per dataset and day."""
    workspace = Workspace.open(spark, source_dir, lake_dir, settings).stored()
    results = refresh_month(workspace, Month(year, month), overwrite)
    return get_stored_row_counts(workspace.lake, [result.dataset for result in results])


def run_month_reload(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str] = DEFAULT_RELOAD_DATASETS,
    ranges: Sequence[Days] = DEFAULT_RELOAD_RANGES,
    lake_dir: str | None = None,
    overwrite: bool = True,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reload date ranges sequentially into a lake (a new one by default); return row counts per dataset and day."""
    workspace = Workspace.open(spark, source_dir, lake_dir, settings).stored()
    for days in ranges:
        reload_days(workspace, names, days, overwrite)
    return get_stored_row_counts(workspace.lake, resolve_datasets(names))
