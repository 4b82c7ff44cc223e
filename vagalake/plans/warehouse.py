"""Raw datasets extracted from the warehouse: applications, attempts, contacts, postings and active job ads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.functions.times import date_to_partitions
from vagalake.functions.values import nan_to_null
from vagalake.plans.dimensions import alias_date_dimension
from vagalake.settings import COUNTED_ORGANISATIONS
from vagalake.sources.datasets import (
    RAW_ACTIVE_JOBS,
    RAW_APPLIES,
    RAW_ATTEMPTS,
    RAW_CONTACTS,
    RAW_POSTINGS,
    Dataset,
)


def build_raw_applies(applies_src: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Return deduplicated applications with plan name and price. A resubmission with a new score is a separate row."""
    return _with_plan(applies_src, plan_history, RAW_APPLIES, "apply_datetime", "score")


def build_raw_attempts(attempts_src: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Return deduplicated application attempts with plan name and price."""
    return _with_plan(
        attempts_src,
        plan_history,
        RAW_ATTEMPTS,
        "apply_attempt_datetime",
        "apply_score",
    )


def build_raw_contacts(contacts_src: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return contacts with their booking date as the partition date, which may differ from the event date."""
    return _conform_to_dataset(
        contacts_src.join(
            alias_date_dimension(dim_date, "date_key", "contact_date"), "date_key"
        ),
        RAW_CONTACTS,
    )


def build_raw_postings(
    postings_src: DataFrame,
    dim_attendant: DataFrame,
    organisations: Sequence[str] = COUNTED_ORGANISATIONS,
) -> DataFrame:
    """Return the job ads activated by the given organisations, deduplicated per day and organisation."""
    in_scope_attendants = dim_attendant.filter(
        F.col("organisation").isin(list(organisations))
    )
    postings = (
        postings_src.filter(F.col("activated_at").isNotNull())
        .join(in_scope_attendants, "attendant_key")
        .withColumn("job_posting_date", F.col("activated_at").cast("date"))
    )
    return _conform_to_dataset(postings, RAW_POSTINGS).distinct()


def build_raw_active_jobs(
    active_jobs_src: DataFrame, dim_attendant: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return the job ads in each daily snapshot, with their entry and activation dates."""
    active_jobs = (
        active_jobs_src.join(
            alias_date_dimension(dim_date, "snapshot_date_key", "job_active_date"),
            "snapshot_date_key",
        )
        .join(
            alias_date_dimension(dim_date, "entry_date_key", "entry_date"),
            "entry_date_key",
            "left",
        )
        .join(
            alias_date_dimension(dim_date, "activation_date_key", "activation_date"),
            "activation_date_key",
            "left",
        )
        .join(dim_attendant, "attendant_key", "left")
    )
    return _conform_to_dataset(active_jobs, RAW_ACTIVE_JOBS).distinct()


def _with_plan(
    df: DataFrame,
    plan_history: DataFrame,
    dataset: Dataset,
    timestamp_col: str,
    score_col: str,
) -> DataFrame:
    plans = plan_history.select(
        "plan_key",
        "user_plan",
        nan_to_null(F.col("user_plan_price")).alias("user_plan_price"),
    )
    events = df.filter(F.col(timestamp_col).isNotNull()).withColumns(
        {
            score_col: nan_to_null(F.col("score")),
            dataset.date_column: F.col(timestamp_col).cast("date"),
        }
    )
    return _conform_to_dataset(
        events.join(plans, "plan_key", "left"), dataset
    ).distinct()


def _conform_to_dataset(df: DataFrame, dataset: Dataset) -> DataFrame:
    return df.withColumns(date_to_partitions(F.col(dataset.date_column))).select(
        *dataset.columns
    )
