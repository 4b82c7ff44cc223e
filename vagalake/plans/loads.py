"""One load job per dataset. Each accepts the options of :func:`load_dataset` and returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vagalake.days import ALL_DAYS, Days
from vagalake.plans.workspace import RECIPES, Workspace
from vagalake.settings import DEFAULT_SETTINGS, LoadSettings
from vagalake.sources import datasets
from vagalake.sources.datasets import Dataset


def load_dataset(
    dataset: Dataset,
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    days: Days = ALL_DAYS,
    overwrite: bool = False,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a dataset's partitions for ``days``, skipping existing ones unless ``overwrite``, and read them back.

    The dataset's inputs are read from the lake. Without ``lake_dir``, a new lake is created in the shared directory
    and the inputs are loaded into it first.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir, settings).stored(
        RECIPES[dataset].inputs
    )
    workspace.load(dataset, days, overwrite)
    return workspace.read(dataset, days)


def extract_applies(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load deduplicated applications from the warehouse, with plan name and price."""
    return load_dataset(datasets.RAW_APPLIES, spark, source_dir, lake_dir, **options)


def extract_apply_attempts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load deduplicated application attempts from the warehouse, with plan name and price."""
    return load_dataset(datasets.RAW_ATTEMPTS, spark, source_dir, lake_dir, **options)


def extract_contacts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load recruiter contacts, with dates looked up in the date dimension."""
    return load_dataset(datasets.RAW_CONTACTS, spark, source_dir, lake_dir, **options)


def extract_job_postings(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load newly activated job ads for the in-scope organisations."""
    return load_dataset(datasets.RAW_POSTINGS, spark, source_dir, lake_dir, **options)


def extract_active_jobs(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load the daily snapshots of active job ads."""
    return load_dataset(
        datasets.RAW_ACTIVE_JOBS, spark, source_dir, lake_dir, **options
    )


def extract_job_searches(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load candidates' successful job searches from the request log."""
    return load_dataset(
        datasets.RAW_JOB_SEARCHES, spark, source_dir, lake_dir, **options
    )


def extract_cv_searches(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load recruiters' CV searches from the request log."""
    return load_dataset(
        datasets.RAW_CV_SEARCHES, spark, source_dir, lake_dir, **options
    )


def extract_standout(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load CV rank responses from the request log, one row per ranked candidate and job."""
    return load_dataset(datasets.RAW_STANDOUT, spark, source_dir, lake_dir, **options)


def extract_service_health(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Load daily request counts per product channel and status class from the request log."""
    return load_dataset(
        datasets.RAW_SERVICE_HEALTH, spark, source_dir, lake_dir, **options
    )


def enrich_applies(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Add channel, device channel and subscription tier to the stored applications."""
    return load_dataset(
        datasets.ENRICHED_APPLIES, spark, source_dir, lake_dir, **options
    )


def enrich_apply_attempts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Add channel and subscription tier to the stored application attempts."""
    return load_dataset(
        datasets.ENRICHED_ATTEMPTS, spark, source_dir, lake_dir, **options
    )


def enrich_contacts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Add the contact type and the candidate's plan on the contact date to the stored contacts."""
    return load_dataset(
        datasets.ENRICHED_CONTACTS, spark, source_dir, lake_dir, **options
    )


def enrich_job_searches(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Add filter columns, keyword forms, the user's plan and query tags to the stored job searches."""
    return load_dataset(
        datasets.ENRICHED_JOB_SEARCHES, spark, source_dir, lake_dir, **options
    )


def enrich_cv_searches(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Add filter columns and keyword forms to the stored CV searches."""
    return load_dataset(
        datasets.ENRICHED_CV_SEARCHES, spark, source_dir, lake_dir, **options
    )


def merge_contacts_applies(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Attribute each stored contact to the application that led to it, with no lookback limit."""
    return load_dataset(
        datasets.CONTACTS_APPLIES, spark, source_dir, lake_dir, **options
    )


def merge_applies_searches(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, **options
) -> DataFrame:
    """Attribute each stored application to the latest search that showed the job in the preceding 24 hours."""
    return load_dataset(
        datasets.APPLIES_SEARCHES, spark, source_dir, lake_dir, **options
    )
