"""Dataset build definitions and dependencies, and the workspace that jobs use to read and load datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days
from vagalake.plans import enrich, health, merge, requests, subscriptions, warehouse
from vagalake.session import run_concurrently, job_pool, new_scratch_path, write_scratch
from vagalake.settings import DEFAULT_SETTINGS, LoadSettings
from vagalake.sources import datasets
from vagalake.sources.datasets import Dataset
from vagalake.sources.lake import Lake, LoadResult, group_files_by_day
from vagalake.sources.tables import Sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Provides access to the source tables and an optional lake.

    Datasets are read from the lake if one is configured. Otherwise they are computed from the sources on the fly.
    Both modes return the same rows, so every analysis works with or without a lake.
    """

    sources: Sources
    lake: Lake | None = None
    settings: LoadSettings = DEFAULT_SETTINGS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        lake_dir: str | None = None,
        settings: LoadSettings = DEFAULT_SETTINGS,
    ) -> Workspace:
        lake = Lake(spark, lake_dir) if lake_dir else None
        return cls(Sources(spark, source_dir, settings.warehouse), lake, settings)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def stored(
        self, required_datasets: Iterable[Dataset] = (), days: Days = ALL_DAYS
    ) -> Workspace:
        """Return this workspace if it has a lake, otherwise a copy with ``required_datasets`` in a scratch lake."""
        return (
            self
            if self.lake
            else self.with_new_lake(dict.fromkeys(required_datasets, days))
        )

    def with_new_lake(self, days_by_dataset: Mapping[Dataset, Days]) -> Workspace:
        """Return a workspace with the given days of each dataset written to a new lake in shared scratch storage."""
        lake = Lake(self.spark, new_scratch_path(self.spark, "lake"))
        run_concurrently(
            self.spark,
            lambda dataset: lake.write(
                dataset, self.build(dataset, days_by_dataset[dataset])
            ),
            days_by_dataset,
        )
        return replace(self, lake=lake)

    def table(self, name: str) -> DataFrame:
        """Read a full source table."""
        return self.sources.table(name)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table for joining to fact tables."""
        return self.sources.dimension(name)

    def read(self, dataset: Dataset, days: Days = ALL_DAYS) -> DataFrame:
        """Return the rows in the given daily partitions of a dataset."""
        return self.lake.read(dataset, days) if self.lake else self.build(dataset, days)

    def read_dated(self, dataset: Dataset, days: Days) -> DataFrame:
        """Return the rows that reports count: those whose partition date and event date are both in ``days``.

        Logs a warning for days with no files in the lake, because reports show days that were never loaded as zeros.
        """
        df = self.read(dataset, days)
        if (
            self.lake
            and days != ALL_DAYS
            and (missing_days := days - Days.of(group_files_by_day(df)))
        ):
            log.warning(
                "%s lacks %d of the %d days asked for: %s",
                dataset,
                len(missing_days),
                len(days),
                missing_days,
            )
        return (
            df
            if dataset.filed_by_date
            else df.filter(days.covers(F.to_date(dataset.date_column)))
        )

    def build(self, dataset: Dataset, days: Days = ALL_DAYS) -> DataFrame:
        """Compute the given days of a dataset from its inputs."""
        recipe = RECIPES[dataset]
        df = recipe.build(self, days).select(*dataset.columns)
        if self.settings.every_filter_key and dataset in datasets.DECLARED_FILTER_KEYS:
            observed_keys = enrich.collect_filter_keys(
                self.read(recipe.inputs[0], days)
            )
            return enrich.with_filter_columns(
                df, sorted(observed_keys - {*datasets.DECLARED_FILTER_KEYS[dataset]})
            )
        return df

    def load(
        self, dataset: Dataset, days: Days = ALL_DAYS, overwrite: bool = False
    ) -> LoadResult:
        """Load the given days of a dataset into the lake, skipping existing partitions unless ``overwrite`` is set."""
        if self.lake is None:
            raise ValueError(f"Loading {dataset} needs a lake.")
        recipe = RECIPES[dataset]
        clustered = recipe.row_by_row and (
            bool(recipe.inputs) or self.sources.log_has_day_folders()
        )
        return self.lake.load(
            dataset,
            lambda days_to_load: self.build(dataset, days_to_load),
            days,
            overwrite,
            clustered,
        )

    def load_layers(
        self, days_by_dataset: Mapping[Dataset, Days], overwrite: bool = False
    ) -> list[LoadResult]:
        """Load datasets concurrently. Each waits only for its own dependencies and is not loaded if one fails."""
        futures: dict[Dataset, Future[LoadResult]] = {}

        def load_after_dependencies(dataset: Dataset) -> LoadResult:
            for dependency in days_by_dataset.keys() & RECIPES[dataset].inputs:
                futures[dependency].result()
            return self.load(dataset, days_by_dataset[dataset], overwrite)

        with job_pool(self.spark, len(RECIPES)) as submit:
            for dataset in sort_by_dependency(days_by_dataset):
                futures[dataset] = submit(load_after_dependencies, dataset)
        return [future.result() for future in futures.values()]


DatasetBuilder = Callable[[Workspace, Days], DataFrame]


@dataclass(frozen=True)
class Recipe:
    """The build definition of a dataset.

    Attributes:
        build: function that computes the dataset for the given days.
        inputs: the upstream datasets it reads.
        row_by_row: whether the build is a narrow transformation (no shuffle) of its input or of the log. If so,
            data read from daily partitions can be written directly to daily partitions.
    """

    build: DatasetBuilder
    inputs: tuple[Dataset, ...]
    row_by_row: bool


LAYERS = ("raw", "enriched", "merged")
RECIPES: dict[Dataset, Recipe] = {}


def _register_recipe(
    dataset: Dataset, *inputs: Dataset, row_by_row: bool = False
) -> Callable[[DatasetBuilder], DatasetBuilder]:
    def register(builder: DatasetBuilder) -> DatasetBuilder:
        RECIPES[dataset] = Recipe(builder, inputs, row_by_row)
        return builder

    return register


def sort_by_dependency(selected_datasets: Iterable[Dataset]) -> list[Dataset]:
    """Sort datasets by layer so that each comes after its dependencies."""
    return sorted(selected_datasets, key=lambda dataset: LAYERS.index(dataset.layer))


def resolve_datasets(names: Iterable[str]) -> list[Dataset]:
    """Resolve names such as ``raw/applies`` to datasets. An unqualified ``applies`` matches in every layer."""
    resolved: list[Dataset] = []
    for name in names:
        matches = [
            dataset for dataset in RECIPES if name in (dataset.name, str(dataset))
        ]
        if not matches:
            raise ValueError(
                f"Unknown dataset {name!r}; choose from {', '.join(map(str, RECIPES))}."
            )
        resolved += matches
    return list(dict.fromkeys(resolved))


def resolve_dataset(name: str) -> Dataset:
    """Resolve a name to a single dataset. An unqualified name resolves to its most downstream layer."""
    return sort_by_dependency(resolve_datasets([name]))[-1]


@_register_recipe(datasets.RAW_APPLIES)
def _build_raw_applies(data: Workspace, days: Days) -> DataFrame:
    applies = data.sources.timed("applies_src", "apply_datetime", days)
    return warehouse.build_raw_applies(applies, data.dimension("plan_history"))


@_register_recipe(datasets.RAW_ATTEMPTS)
def _build_raw_attempts(data: Workspace, days: Days) -> DataFrame:
    attempts = data.sources.timed("attempts_src", "apply_attempt_datetime", days)
    return warehouse.build_raw_attempts(attempts, data.dimension("plan_history"))


@_register_recipe(datasets.RAW_CONTACTS)
def _build_raw_contacts(data: Workspace, days: Days) -> DataFrame:
    return warehouse.build_raw_contacts(
        data.sources.booked("contacts_src", "date_key", days),
        data.dimension("dim_date"),
    )


@_register_recipe(datasets.RAW_POSTINGS)
def _build_raw_postings(data: Workspace, days: Days) -> DataFrame:
    postings = data.sources.timed("postings_src", "activated_at", days)
    return warehouse.build_raw_postings(
        postings, data.dimension("dim_attendant"), data.settings.organisations
    )


@_register_recipe(datasets.RAW_ACTIVE_JOBS)
def _build_raw_active_jobs(data: Workspace, days: Days) -> DataFrame:
    snapshots = data.sources.booked("active_jobs_src", "snapshot_date_key", days)
    return warehouse.build_raw_active_jobs(
        snapshots, data.dimension("dim_attendant"), data.dimension("dim_date")
    )


@_register_recipe(datasets.RAW_JOB_SEARCHES, row_by_row=True)
def _build_raw_job_searches(data: Workspace, days: Days) -> DataFrame:
    return requests.with_row_id(
        requests.job_searches(data.sources.logs(days), data.settings.log)
    )


@_register_recipe(datasets.RAW_CV_SEARCHES, row_by_row=True)
def _build_raw_cv_searches(data: Workspace, days: Days) -> DataFrame:
    return requests.with_row_id(
        requests.cv_searches(data.sources.logs(days), data.settings.log)
    )


@_register_recipe(datasets.RAW_STANDOUT, row_by_row=True)
def _build_raw_standout(data: Workspace, days: Days) -> DataFrame:
    return requests.with_row_id(
        requests.parse_resume_ranks(data.sources.logs(days), data.settings.log)
    )


@_register_recipe(datasets.RAW_SERVICE_HEALTH)
def _build_raw_service_health(data: Workspace, days: Days) -> DataFrame:
    return health.service_health(data.sources.logs(days), data.settings.log)


@_register_recipe(datasets.ENRICHED_APPLIES, datasets.RAW_APPLIES, row_by_row=True)
def _build_enriched_applies(data: Workspace, days: Days) -> DataFrame:
    return enrich.build_enriched_applies(
        data.read(datasets.RAW_APPLIES, days), data.dimension("dim_origin")
    )


@_register_recipe(datasets.ENRICHED_ATTEMPTS, datasets.RAW_ATTEMPTS, row_by_row=True)
def _build_enriched_attempts(data: Workspace, days: Days) -> DataFrame:
    return enrich.build_enriched_attempts(
        data.read(datasets.RAW_ATTEMPTS, days), data.dimension("dim_origin")
    )


@_register_recipe(datasets.ENRICHED_CONTACTS, datasets.RAW_CONTACTS)
def _build_enriched_contacts(data: Workspace, days: Days) -> DataFrame:
    plans = subscriptions.get_plans_at_contact_time(
        data.sources.timed("contacts_src", "contact_ts", days),
        _read_overlapping_subscriptions(data, days),
        data.dimension("plan_history"),
    )
    return enrich.build_enriched_contacts(
        data.read(datasets.RAW_CONTACTS, days),
        data.dimension("dim_contact_type"),
        plans,
    )


@_register_recipe(datasets.ENRICHED_JOB_SEARCHES, datasets.RAW_JOB_SEARCHES)
def _build_enriched_job_searches(data: Workspace, days: Days) -> DataFrame:
    searches = data.read(datasets.RAW_JOB_SEARCHES, days)
    history = _read_overlapping_subscriptions(data, days)
    # The searches are read twice, so materialise them to avoid parsing the log again.
    searches = searches if data.lake else write_scratch(searches, "searches")
    return enrich.build_enriched_job_searches(
        searches, history, data.dimension("plan_history"), days
    )


@_register_recipe(
    datasets.ENRICHED_CV_SEARCHES, datasets.RAW_CV_SEARCHES, row_by_row=True
)
def _build_enriched_cv_searches(data: Workspace, days: Days) -> DataFrame:
    return enrich.build_enriched_cv_searches(data.read(datasets.RAW_CV_SEARCHES, days))


@_register_recipe(
    datasets.CONTACTS_APPLIES, datasets.ENRICHED_CONTACTS, datasets.ENRICHED_APPLIES
)
def _build_contacts_applies(data: Workspace, days: Days) -> DataFrame:
    # Raw and enriched contacts both have the required columns, so skip enrichment when there is no lake.
    contacts = data.read(
        datasets.ENRICHED_CONTACTS if data.lake else datasets.RAW_CONTACTS, days
    )
    return merge.join_contacts_to_applies(
        contacts, data.read(datasets.ENRICHED_APPLIES, days.and_all_before())
    )


@_register_recipe(
    datasets.APPLIES_SEARCHES, datasets.RAW_APPLIES, datasets.RAW_JOB_SEARCHES
)
def _build_applies_searches(data: Workspace, days: Days) -> DataFrame:
    # A search can be in any partition, so filter on its event date and rely on file statistics for data skipping.
    in_lookback_window = days.widened(before=merge.SEARCH_LOOKBACK.days).covers(
        F.col("search_date")
    )
    searches = data.read(datasets.RAW_JOB_SEARCHES).filter(in_lookback_window)
    return merge.join_applies_to_searches(
        data.read(datasets.RAW_APPLIES, days), searches
    )


def _read_overlapping_subscriptions(data: Workspace, days: Days) -> DataFrame:
    return data.table("subscription_history").filter(
        days.may_overlap(F.col("valid_from"), F.col("valid_to"))
    )
