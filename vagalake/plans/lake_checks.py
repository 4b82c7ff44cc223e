"""Data quality checks that compare a report month with the preceding months before the report is published."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Days, Month
from vagalake.functions.times import date_from_partitions
from vagalake.plans.runs import refresh_month
from vagalake.plans.workspace import Workspace
from vagalake.session import run_concurrently, new_scratch_path
from vagalake.settings import REPORT_MONTH
from vagalake.sources import datasets
from vagalake.sources.datasets import Dataset
from vagalake.sources.files import create_small_df
from vagalake.sources.lake import Lake

log = logging.getLogger(__name__)

# The columns that the report's charts and keyword tables are grouped by.
CHECKED_COLUMNS = {
    datasets.ENRICHED_APPLIES: (
        "report_channel",
        "apply_device_channel",
        "subscription",
    ),
    datasets.ENRICHED_CONTACTS: ("origem", "descricao", "subscription"),
    datasets.ENRICHED_JOB_SEARCHES: ("browser_device", "subscription", "keywords_stem"),
    datasets.ENRICHED_CV_SEARCHES: ("has_filters", "keywords_stem"),
}
BASELINE_MONTHS = 3
SHIFT_LIMIT = 0.2
FINDINGS_SCHEMA = (
    "dataset string, column_name string, month_rows bigint, baseline_rows bigint, month_nulls bigint, "
    "baseline_nulls bigint, new_values bigint, shift double, passed boolean"
)


@dataclass(frozen=True)
class LakeCheckResult:
    """A month's stored ``findings`` and its ``failed`` checks, each named ``dataset.column``."""

    findings: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_lake_checks(
    spark: SparkSession,
    source_dir: str,
    year: int = REPORT_MONTH.year,
    month: int = REPORT_MONTH.month,
    lake_dir: str | None = None,
    columns: Mapping[Dataset, Sequence[str]] = CHECKED_COLUMNS,
    shift_limit: float = SHIFT_LIMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Report null counts, new values and distribution shift per column for a month against the preceding months.

    Without ``lake_dir``, a new lake is refreshed for the month first.
    """
    workspace = Workspace.open(spark, source_dir, lake_dir).stored()
    if not lake_dir:
        refresh_month(workspace, Month(year, month))
    output_dir = output_dir or new_scratch_path(spark, "checks")
    return check_month(
        workspace.lake, Month(year, month), output_dir, columns, shift_limit
    ).findings


def check_month(
    lake: Lake,
    month: Month,
    output_dir: str,
    columns: Mapping[Dataset, Sequence[str]] = CHECKED_COLUMNS,
    shift_limit: float = SHIFT_LIMIT,
) -> LakeCheckResult:
    """Compare each column with the previous three months and overwrite ``<output_dir>/report_month=<yyyy-mm>``.

    A column's ``shift`` is the total variation distance between its month and baseline distributions, counting null
    as a value. A check passes if the shift is at most ``shift_limit``, and fails if either period has no rows. A
    missing dataset or column is treated as having no values and does not block other checks. The lake is not modified.
    """
    threshold = Fraction(str(shift_limit))
    baseline_days = month.shifted(-1).window(BASELINE_MONTHS - 1)

    def check_dataset(dataset: Dataset) -> list[tuple]:
        return _compute_findings(
            lake,
            dataset,
            list(dict.fromkeys(columns[dataset])),
            month.window(),
            baseline_days,
            threshold,
        )

    rows = [
        row
        for findings in run_concurrently(lake.spark, check_dataset, columns)
        for row in findings
    ]
    output_path = f"{output_dir}/report_month={month}"
    create_small_df(lake.spark, rows, FINDINGS_SCHEMA).write.parquet(
        output_path, mode="overwrite"
    )
    if failed := tuple(
        f"{dataset}.{column}" for dataset, column, *_, passed in rows if not passed
    ):
        log.warning(
            "%d of %d checks of %s failed: %s",
            len(failed),
            len(rows),
            month,
            ", ".join(failed),
        )
    return LakeCheckResult(
        lake.spark.read.schema(FINDINGS_SCHEMA).parquet(output_path), failed
    )


def _compute_findings(
    lake: Lake,
    dataset: Dataset,
    columns: list[str],
    month_days: Days,
    baseline_days: Days,
    threshold: Fraction,
) -> list:
    """Compute the findings for all columns in a single scan.

    Both periods' row counts come from the file footers, so proportions can be compared with exact integer arithmetic.
    """
    if not columns:
        return []
    days = month_days | baseline_days
    daily_counts = lake.row_counts(dataset, month_days | baseline_days)
    month_rows, baseline_rows = (
        sum(daily_counts.get(day, 0) for day in period)
        for period in (month_days, baseline_days)
    )
    df = (
        lake.read(dataset, days)
        if set(columns) <= set(dataset.columns)
        else lake.read_all_columns(dataset, days)
    )
    values = F.array(
        *(
            (F.col(name) if name in df.columns else F.lit(None)).cast("string")
            for name in columns
        )
    )
    in_month = F.col("in_month")
    value_counts = (
        df.select(
            month_days.covers(date_from_partitions()).alias("in_month"),
            F.posexplode(values).alias("place", "value"),
        )
        .groupBy("place", "value")
        .agg(F.count_if(in_month).alias("now"), F.count_if(~in_month).alias("before"))
    )

    def scale_count(count_col: str, factor: int) -> Column:
        return F.col(count_col).cast("decimal(18,0)") * F.lit(factor).cast(
            "decimal(18,0)"
        )

    summary = value_counts.groupBy("place").agg(
        *(
            F.sum(F.when(F.isnull("value"), F.col(count_col)).otherwise(0))
            for count_col in ("now", "before")
        ),
        F.count_if(F.isnotnull("value") & (F.col("before") == 0)),
        F.sum(
            F.abs(scale_count("now", baseline_rows) - scale_count("before", month_rows))
        ),
    )
    metrics_by_index = {index: metrics for index, *metrics in summary.collect()}
    findings = []
    for index, name in enumerate(columns):
        *metrics, abs_diff_sum = metrics_by_index.get(index, (0, 0, 0, 0))
        shift = (
            Fraction(int(abs_diff_sum), 2 * month_rows * baseline_rows)
            if month_rows and baseline_rows
            else None
        )
        result = (None, False) if shift is None else (float(shift), shift <= threshold)
        findings.append(
            (dataset.name, name, month_rows, baseline_rows, *metrics, *result)
        )
    return findings
