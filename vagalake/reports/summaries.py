"""Aggregations over lake datasets: the generic :func:`summarise` and the standard reports built on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Days, Month
from vagalake.functions.channels import CANDIDATE_CHANNELS, HIRER_CHANNELS, JOB_SEARCH
from vagalake.functions.labels import format_two_digits
from vagalake.functions.tiers import score_band
from vagalake.functions.times import date_from_partitions
from vagalake.functions.values import contains_any, is_true
from vagalake.operators.joins import lookup_join
from vagalake.operators.summaries import count_with_ids, fill_missing_days
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import with_day_type
from vagalake.settings import (
    BLOCKED_EMPLOYERS,
    HEALTH_WINDOW,
    REPORT_MONTH,
    REPORT_WINDOW,
)
from vagalake.sources import datasets
from vagalake.sources.datasets import DAY_COLUMNS, Dataset

# A recruiter action counts as a candidate contact if its description contains one of these substrings.
COUNTED_ACTIONS = (
    "Aba Contato - Deslogado",
    "Agendamento de entrevista",
    "Convite para vaga",
    "Envio de mensagem",
    "Impressão de curriculo",
    "Marcação",
    "Movimentação de Etapa",
    "Visualização dos dados de contato",
)

MATCH_COUNT_COLUMN = "_matches"
ATTEMPT_CHANNELS = (JOB_SEARCH, "Sugestão de Vagas", "Auto-Apply")
SEARCH_CATEGORIES = (
    "keywords_norm",
    "keywords_stem",
    "query_classification",
    "query_classification_tags",
    "subscription",
    "fl_paid_user",
)


def apply_counting_rules(
    df: DataFrame, dataset: Dataset, blocked_employers: Sequence[int]
) -> DataFrame:
    """Apply the business rules shared by all of a dataset's metrics, so counts are consistent across reports."""
    if dataset.name == datasets.RAW_APPLIES.name:
        return df.withColumn("apply_quali", score_band(F.col("score")))
    if dataset.name == datasets.RAW_JOB_SEARCHES.name:
        return df.filter(F.col("is_pja") == 0)
    if dataset == datasets.ENRICHED_CONTACTS:
        is_blocked = is_true(F.col("emp_id").isin(list(blocked_employers)))
        return df.filter(
            ~is_blocked & contains_any(F.col("descricao"), COUNTED_ACTIONS)
        )
    return df


@dataclass(frozen=True)
class Lookup:
    """A lookup table that provides additional columns for a summary.

    It is left-joined by matching ``key`` to the dataset column ``on``, which defaults to the same name. A row is
    counted once per match, or once with null lookup columns if unmatched. Null join keys never match.
    """

    table: DataFrame
    key: str
    on: str | None = None

    def attach(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join in the ``columns`` missing from ``df``. Duplicate matches collapse into one row with a match count."""
        join_key = self.on or self.key
        new_columns = [
            name
            for name in dict.fromkeys(columns)
            if name in self.table.columns and name not in df.columns
        ]
        lookup_df = self.table.groupBy(
            F.col(self.key).alias(join_key), *new_columns
        ).agg(F.count("*").alias(MATCH_COUNT_COLUMN))
        return lookup_join(df, lookup_df, [join_key]).fillna(1, [MATCH_COUNT_COLUMN])


def summarise(
    workspace: Workspace,
    dataset: Dataset,
    days: Days,
    group_by: Sequence[str],
    id_column: str = "usr_id",
    only: Mapping[str, Sequence] | None = None,
    lookup: Lookup | None = None,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Count a dataset's rows and distinct ``id_column`` values per group, reading only the given days.

    Service health is pre-aggregated, so its hits are summed instead. The dataset's counting rules are applied first,
    then the ``only`` filter (allowed values per column), then the ``prepare`` transform, which may add grouping
    columns, and finally the ``lookup`` join. Grouping by year, month and day also fills missing days with zeros,
    pads ``day`` to two digits and adds ``day_type``.
    """
    is_daily = "day" in group_by
    if is_daily and not set(DAY_COLUMNS) <= set(group_by):
        raise ValueError("Grouping by day needs year and month as well.")

    df = apply_counting_rules(
        workspace.read_dated(dataset, days), dataset, blocked_employers
    )
    for column, values in (only or {}).items():
        df = df.filter(F.col(column).isin(list(values)))
    df = prepare(df) if prepare else df
    df = (
        lookup.attach(df, [*group_by, id_column])
        if lookup
        else df.withColumn(MATCH_COUNT_COLUMN, F.lit(1))
    )
    if dataset == datasets.RAW_SERVICE_HEALTH:
        summary_df = df.groupBy(*group_by).agg(
            F.sum(F.col("status_hit") * F.col(MATCH_COUNT_COLUMN)).alias(
                dataset.measure
            )
        )
    else:
        summary_df = count_with_ids(
            df, group_by, dataset.measure, id_column, F.col(MATCH_COUNT_COLUMN)
        )
    if not is_daily:
        return summary_df

    filled_df = fill_missing_days(
        summary_df, [name for name in group_by if name not in DAY_COLUMNS], days
    )
    day_type_df = with_day_type(
        filled_df, date_from_partitions(), workspace.dimension("dim_date")
    )
    return day_type_df.withColumn("day", format_two_digits(F.col("day")))


@dataclass(frozen=True)
class Section:
    """A section of the monthly report: one dataset aggregated by day, with a page for each of its ``channels``."""

    name: str
    dataset: Dataset
    window: tuple[int, int]
    channel_column: str
    channels: tuple[str, ...]
    categories: tuple[str, ...]

    def summary(
        self,
        workspace: Workspace,
        month: Month,
        blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
    ) -> DataFrame:
        """Return daily metrics grouped by channel and all categories, including channels with no report page."""
        group_by = [self.channel_column, *self.categories, *DAY_COLUMNS]
        return summarise(
            workspace,
            self.dataset,
            month.window(*self.window),
            group_by,
            blocked_employers=blocked_employers,
        )

    def workspace(
        self, spark: SparkSession, source_dir: str, lake_dir: str | None, month: Month
    ) -> Workspace:
        """Open a workspace on the given lake, or on a new lake loaded with the section's date window."""
        return Workspace.open(spark, source_dir, lake_dir).stored(
            [self.dataset], month.window(*self.window)
        )


APPLIES = Section(
    name="applies",
    dataset=datasets.ENRICHED_APPLIES,
    window=REPORT_WINDOW,
    channel_column="report_channel",
    channels=CANDIDATE_CHANNELS,
    categories=("apply_device_channel", "subscription", "apply_quali"),
)
CONTACTS_APPLIES = Section(
    name="contacts-applies",
    dataset=datasets.CONTACTS_APPLIES,
    window=REPORT_WINDOW,
    channel_column="report_channel",
    channels=CANDIDATE_CHANNELS,
    categories=("subscription",),
)
CONTACTS = Section(
    name="contacts",
    dataset=datasets.ENRICHED_CONTACTS,
    window=REPORT_WINDOW,
    channel_column="origem",
    channels=HIRER_CHANNELS,
    categories=("subscription",),
)
SERVICE_HEALTH = Section(
    name="logs",
    dataset=datasets.RAW_SERVICE_HEALTH,
    window=HEALTH_WINDOW,
    channel_column="channel",
    channels=CANDIDATE_CHANNELS + HIRER_CHANNELS,
    categories=("status_label",),
)
SECTIONS = (APPLIES, CONTACTS_APPLIES, CONTACTS, SERVICE_HEALTH)


def report_applies(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count daily applications and applicants by channel, device, tier and match quality, year over year."""
    return APPLIES.summary(APPLIES.workspace(spark, source_dir, lake_dir, month), month)


def report_contacts_applies(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count daily contacts attributed to an application, by the application's channel and tier, year over year."""
    return CONTACTS_APPLIES.summary(
        CONTACTS_APPLIES.workspace(spark, source_dir, lake_dir, month), month
    )


def report_contacts(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
) -> DataFrame:
    """Count daily qualifying contacts by hirer product and candidate tier, excluding blocked employers."""
    return CONTACTS.summary(
        CONTACTS.workspace(spark, source_dir, lake_dir, month), month, blocked_employers
    )


def report_service_health(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count daily requests by product channel and status class, over six months."""
    return SERVICE_HEALTH.summary(
        SERVICE_HEALTH.workspace(spark, source_dir, lake_dir, month), month
    )


def report_job_searches(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count daily organic job searches and distinct users by query, classification, tier and paid flag."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    group_by = [*SEARCH_CATEGORIES, *DAY_COLUMNS]
    return summarise(
        workspace,
        datasets.ENRICHED_JOB_SEARCHES,
        month.window(*REPORT_WINDOW),
        group_by,
    )


def report_apply_attempts(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    channels: Sequence[str] = ATTEMPT_CHANNELS,
) -> DataFrame:
    """Count daily application attempts and distinct candidates by tier, for the given channels."""
    return summarise(
        Workspace.open(spark, source_dir, lake_dir),
        datasets.ENRICHED_ATTEMPTS,
        month.window(*REPORT_WINDOW),
        ["report_channel", "subscription", *DAY_COLUMNS],
        only={"report_channel": channels},
    )


def report_job_postings(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count daily new job ads and distinct posting employers by organisation, year over year."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    group_by = ["organisation", *DAY_COLUMNS]
    return summarise(
        workspace,
        datasets.RAW_POSTINGS,
        month.window(*REPORT_WINDOW),
        group_by,
        "emp_id",
    )


def report_active_jobs(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Compute monthly ad-days, distinct active ads and mean days active by organisation, year over year."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    group_by = ["organisation", "year", "month"]
    return summarise(
        workspace,
        datasets.RAW_ACTIVE_JOBS,
        month.window(*REPORT_WINDOW),
        group_by,
        "vag_id",
    )


def report_standout(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count monthly CV rankings shown and candidates ranked, by origin and rank label, year over year."""
    workspace = Workspace.open(spark, source_dir, lake_dir)
    group_by = ["origin", "label", "year", "month"]
    return summarise(
        workspace,
        datasets.RAW_STANDOUT,
        month.window(*REPORT_WINDOW),
        group_by,
        "user_id",
    )
