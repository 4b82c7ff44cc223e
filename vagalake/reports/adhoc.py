"""Ad hoc summaries and chart tables. Requests are declarative, so adding one requires no code changes."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days, Month
from vagalake.functions.channels import CLIENT_ERROR, SERVER_ERROR
from vagalake.functions.times import month_start, date_from_partitions
from vagalake.operators.summaries import (
    MIN_LABELLED_SHARE,
    fill_missing_days,
    union_labelled,
)
from vagalake.plans.workspace import Workspace, resolve_dataset
from vagalake.reports.calendar import get_period_label
from vagalake.reports.charts import stacked_bars
from vagalake.reports.summaries import Lookup, apply_counting_rules, summarise
from vagalake.session import run_concurrently, new_scratch_path
from vagalake.settings import BLOCKED_EMPLOYERS
from vagalake.sources.datasets import DAY_COLUMNS, RAW_SERVICE_HEALTH, Dataset
from vagalake.sources.tables import SCHEMAS


@dataclass(frozen=True, kw_only=True)
class Request:
    """A request for a named table over a dataset (``layer/name``) and a date window (see :meth:`Month.window`)."""

    name: str
    dataset: str
    month: Month
    months_back: int = 0
    years_back: int = 0
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"A request is named with letters, digits, dashes and underscores, not {self.name!r}."
            )

    @classmethod
    def all_from_json(cls, text: str) -> list[Self]:
        """Parse requests from a JSON array of objects keyed by field name, with months formatted like ``2024-03``."""
        return [
            cls(**fields | {"month": Month.parse(fields["month"])})
            for fields in json.loads(text)
        ]

    @property
    def days(self) -> Days:
        return self.month.window(self.months_back, self.years_back)

    def inputs(self) -> list[tuple[Dataset, Days]]:
        """Return the input datasets and the days to read from each."""
        return [(resolve_dataset(self.dataset), self.days)]


@dataclass(frozen=True, kw_only=True)
class SummaryRequest(Request):
    """Parameters for a call to :func:`summarise`.

    ``lookup`` is a source table name, a lake dataset such as ``raw/job-postings``, or a path ending in ``.parquet``.
    The join keys are ``lookup_key`` in the lookup table and ``lookup_on`` (default: ``lookup_key``) in the dataset.
    """

    groups: Sequence[str]
    id_column: str = "usr_id"
    only: Mapping[str, Sequence] | None = None
    lookup: str | None = None
    lookup_key: str | None = None
    lookup_on: str | None = None

    def inputs(self) -> list[tuple[Dataset, Days]]:
        is_lake_lookup = (
            self.lookup
            and self.lookup not in SCHEMAS
            and not self.lookup.endswith(".parquet")
        )
        return super().inputs() + (
            [(resolve_dataset(self.lookup), ALL_DAYS)] if is_lake_lookup else []
        )

    def table(self, data: Workspace) -> DataFrame:
        """Aggregate the dataset's measure by group, adding ``ids`` and the measure per ID except for service health."""
        lookup = (
            Lookup(self._lookup_table(data), self.lookup_key, self.lookup_on)
            if self.lookup
            else None
        )
        dataset = resolve_dataset(self.dataset)
        blocked_employers = self.blocked_employers
        return summarise(
            data,
            dataset,
            self.days,
            self.groups,
            self.id_column,
            self.only,
            lookup,
            blocked_employers,
        )

    def _lookup_table(self, data: Workspace) -> DataFrame:
        if not self.lookup_key:
            raise ValueError(f"The lookup of {self.name!r} needs a lookup_key.")
        if self.lookup.endswith(".parquet"):
            return data.spark.read.parquet(self.lookup)
        return (
            data.dimension(self.lookup)
            if self.lookup in SCHEMAS
            else data.read(resolve_dataset(self.lookup))
        )


@dataclass(frozen=True, kw_only=True)
class ChartRequest(Request):
    """A monthly or ``daily`` bar chart stacked by ``category``. Segments below ``min_share`` are not labelled."""

    category: str
    daily: bool = False
    decimals: int = 1
    min_share: float = MIN_LABELLED_SHARE

    def table(self, data: Workspace) -> DataFrame:
        """Return one row per ``chart_date`` and category. Daily charts zero-fill empty days for every category."""
        dataset = resolve_dataset(self.dataset)
        df = apply_counting_rules(
            data.read_dated(dataset, self.days), dataset, self.blocked_employers
        )
        measure = F.sum("status_hit") if dataset == RAW_SERVICE_HEALTH else F.count("*")
        counts = df.groupBy(F.col(self.category).alias("segment"), *DAY_COLUMNS).agg(
            measure.alias("stats")
        )
        if self.daily:
            counts = fill_missing_days(counts, ["segment"], self.days)
        chart_date = (
            date_from_partitions()
            if self.daily
            else month_start(date_from_partitions())
        )
        group_columns = {
            "chart_date": chart_date,
            "period": get_period_label(chart_date, self.month, self.months_back),
        }
        return stacked_bars(
            counts.withColumns(group_columns),
            "segment",
            list(group_columns),
            self.decimals,
            self.min_share,
        )


DEFAULT_SUMMARIES = (
    SummaryRequest(
        name="qualified",
        dataset="enriched/applies",
        month=Month(2024, 3),
        months_back=11,
        only={"apply_quali": ["Apply Altamente Qualificado"]},
        lookup="dim_date",
        lookup_key="cal_date",
        lookup_on="apply_date",
        groups=["report_channel", "is_holiday"],
        id_column="vag_id",
    ),
    SummaryRequest(
        name="hirers",
        dataset="enriched/contacts",
        month=Month(2023, 12),
        months_back=2,
        years_back=1,
        lookup="raw/job-postings",
        lookup_key="vag_id",
        groups=["origem", "organisation"],
        id_column="recruiter_id",
    ),
    SummaryRequest(
        name="errors",
        dataset="raw/logs-health-check",
        month=Month(2023, 8),
        months_back=4,
        only={"status_label": [CLIENT_ERROR, SERVER_ERROR]},
        groups=["channel", "status_label"],
    ),
)
DEFAULT_CHARTS = (
    ChartRequest(
        name="tiers",
        dataset="enriched/applies",
        month=Month(2023, 12),
        months_back=2,
        years_back=1,
        category="subscription",
        decimals=2,
        min_share=0.1,
    ),
    ChartRequest(
        name="attempts",
        dataset="enriched/apply-attempts",
        month=Month(2024, 2),
        months_back=13,
        years_back=1,
        category="report_channel",
        min_share=0,
    ),
    ChartRequest(
        name="ads",
        dataset="raw/job-postings",
        month=Month(2023, 12),
        years_back=1,
        category="organisation",
        daily=True,
        decimals=0,
        min_share=0.2,
    ),
)


def write_requested_tables(
    data: Workspace,
    requests: Sequence[SummaryRequest | ChartRequest],
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Write each request's table to ``<output_dir>/<name>`` in overwrite mode and return the written tables.

    If the workspace has no lake, a scratch lake is first loaded with only the days the requests need.
    """
    if len({request.name for request in requests}) < len(requests):
        raise ValueError(
            "Two requests have the same name, and would write over each other."
        )
    output_dir = output_dir or new_scratch_path(data.spark, "requested")
    if not data.lake:
        days_by_dataset: dict[Dataset, Days] = {}
        for dataset, days in (
            dependency for request in requests for dependency in request.inputs()
        ):
            days_by_dataset[dataset] = days_by_dataset.get(dataset, days) | days
        data = data.with_new_lake(days_by_dataset)

    def write_table(request: SummaryRequest | ChartRequest) -> DataFrame:
        df = request.table(data)
        path = f"{output_dir}/{request.name}"
        df.write.parquet(path, mode="overwrite")
        return data.spark.read.schema(df.schema).parquet(path)

    return {
        request.name: table
        for request, table in zip(
            requests, run_concurrently(data.spark, write_table, requests)
        )
    }


def run_adhoc_summary(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    requests: Sequence[SummaryRequest] = DEFAULT_SUMMARIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write summaries of any datasets with custom date windows, groups, filters and lookups, and return their union.

    Each summary is written with its own column names. In the union, the grouping columns are cast to strings and
    named ``group_1``, ``group_2`` and so on, and the measure is named ``stats``.
    """
    tables = write_requested_tables(
        Workspace.open(spark, source_dir, lake_dir), requests, output_dir
    )
    max_group_columns = max(len(request.groups) for request in requests)

    def align_schema(request: SummaryRequest) -> DataFrame:
        df = tables[request.name]
        measure = F.col(resolve_dataset(request.dataset).measure)
        group_columns = [
            *map(F.col, request.groups),
            *[F.lit(None)] * max_group_columns,
        ][:max_group_columns]
        id_count = F.col("ids") if "ids" in df.columns else F.lit(None).cast("bigint")
        return df.select(
            *(
                column.cast("string").alias(f"group_{index}")
                for index, column in enumerate(group_columns, 1)
            ),
            measure.alias("stats"),
            id_count.alias("ids"),
            F.when(id_count == 0, 0.0)
            .otherwise(measure / id_count)
            .alias("stats_per_ids"),
        )

    return union_labelled(
        "request", {request.name: align_schema(request) for request in requests}
    )


def run_adhoc_charts(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    requests: Sequence[ChartRequest] = DEFAULT_CHARTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write chart tables for the requested datasets, date windows, grains and categories, and return their union."""
    return union_labelled(
        "request",
        write_requested_tables(
            Workspace.open(spark, source_dir, lake_dir), requests, output_dir
        ),
    )
