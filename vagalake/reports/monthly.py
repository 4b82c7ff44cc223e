"""Entry point for the monthly report: summarise the lake and write all chart tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.plans.runs import refresh_month
from vagalake.plans.workspace import Workspace
from vagalake.reports.charts import (
    YOY_GROUP_COLUMNS,
    DAILY_GROUP_COLUMNS,
    prepare_chart_data,
    plain_month_bars,
    stacked_bars,
)
from vagalake.reports.keywords import SEARCH_PRODUCTS, most_searched
from vagalake.reports.summaries import SECTIONS, Section
from vagalake.session import run_concurrently, new_scratch_path
from vagalake.settings import BLOCKED_EMPLOYERS, REPORT_MONTH

log = logging.getLogger(__name__)


def write_report(
    data: Workspace,
    month: Month,
    output_dir: str,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
) -> dict[str, DataFrame]:
    """Write a month's tables to ``<output_dir>/<table>/report_month=<yyyy-mm>`` and return the written tables.

    The lake is read once to build the summaries, and all other tables are derived from them. A rerun overwrites
    only that month's partitions.
    """
    required_datasets = [section.dataset for section in SECTIONS] + [
        product.enriched for product in SEARCH_PRODUCTS
    ]
    if missing_datasets := [
        str(dataset)
        for dataset in required_datasets
        if data.lake and not data.lake.folder(dataset).exists()
    ]:
        raise FileNotFoundError(
            f"Refresh the lake first: it has no {', '.join(missing_datasets)}."
        )

    def write_tables(
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            df = builders[name]()
            path = f"{output_dir}/{name}/report_month={month}"
            df.write.parquet(path, mode="overwrite")
            log.info("wrote %s", path)
            return data.spark.read.schema(df.schema).parquet(path)

        return dict(zip(builders, run_concurrently(data.spark, write_table, builders)))

    sections = {f"summary_{section.name}": section for section in SECTIONS}
    products = {f"keywords_{product.name}": product for product in SEARCH_PRODUCTS}
    summaries = write_tables(
        {
            name: partial(section.summary, data, month, blocked_employers)
            for name, section in sections.items()
        }
        | {
            name: partial(product.summary, data, month, from_enriched=True)
            for name, product in products.items()
        }
    )

    chart_data = {
        section: prepare_chart_data(section, summaries[name], month)
        for name, section in sections.items()
    }
    keyword_summaries = {product: summaries[name] for name, product in products.items()}
    return summaries | write_tables(
        {
            **get_chart_table_builders(chart_data),
            "top_keywords": partial(most_searched, keyword_summaries),
        }
    )


def get_chart_table_builders(
    chart_data: Mapping[Section, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return chart table builders covering all sections. ``breakdown`` names the column a chart is segmented by."""
    common_columns = ["section", *YOY_GROUP_COLUMNS, "day", "stats"]
    section_dfs = {
        section: df.withColumn("section", F.lit(section.name))
        for section, df in chart_data.items()
    }
    totals = reduce(
        DataFrame.union, (df.select(*common_columns) for df in section_dfs.values())
    )
    segments = reduce(
        DataFrame.union,
        (
            df.unpivot(common_columns, list(section.categories), "breakdown", "segment")
            for section, df in section_dfs.items()
        ),
    )
    build_monthly = partial(
        stacked_bars, segments, "segment", ["section", "breakdown", *YOY_GROUP_COLUMNS]
    )
    build_daily = partial(
        stacked_bars,
        segments,
        "segment",
        ["section", "breakdown", *DAILY_GROUP_COLUMNS],
    )
    return {
        "monthly_totals": partial(plain_month_bars, totals, ["section", "channel"]),
        "monthly_volume": partial(build_monthly, decimals=0),
        "monthly_share": build_monthly,
        "daily_volume": partial(build_daily, also_hidden=["total"]),
        "daily_share": build_daily,
    }


def channel_reports(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Return monthly volumes and shares for every channel, section and breakdown in a single table."""
    data = Workspace.open(spark, source_dir, lake_dir)
    chart_dfs = run_concurrently(
        spark,
        lambda section: prepare_chart_data(
            section, section.summary(data, month), month
        ),
        SECTIONS,
    )
    return get_chart_table_builders(dict(zip(SECTIONS, chart_dfs)))["monthly_share"]()


def run_monthly_report(
    spark: SparkSession,
    source_dir: str,
    year: int = REPORT_MONTH.year,
    month: int = REPORT_MONTH.month,
    lake_dir: str | None = None,
    blocked_employers: Sequence[int] = BLOCKED_EMPLOYERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the monthly report tables and return the monthly totals per section and channel.

    If ``lake_dir`` is not set, a scratch lake is first loaded for the report month.
    """
    report_month = Month(year, month)
    data = Workspace.open(spark, source_dir, lake_dir).stored()
    if not lake_dir:
        refresh_month(data, report_month)
    tables = write_report(
        data,
        report_month,
        output_dir or new_scratch_path(spark, "report"),
        blocked_employers,
    )
    totals = tables["monthly_totals"].withColumnRenamed("month_num", "month")
    return totals.select("section", "channel", "year", "month", "stats", "stats_label")
