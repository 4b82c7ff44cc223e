"""Search keyword reports: year-over-year search counts per stemmed query, and the top queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Month
from vagalake.functions.channels import CV_SEARCH, JOB_SEARCH
from vagalake.operators.ordered import top_per_key
from vagalake.operators.summaries import union_labelled
from vagalake.plans.enrich import with_keyword_forms
from vagalake.plans.workspace import Workspace
from vagalake.reports.calendar import get_period_label
from vagalake.reports.summaries import summarise
from vagalake.settings import KEYWORD_WINDOW, REPORT_MONTH
from vagalake.sources import datasets
from vagalake.sources.datasets import Dataset

RECENT_PERIOD = "3 Months"
TOP_KEYWORDS = 20


@dataclass(frozen=True)
class SearchProduct:
    """A search product (jobs or CVs), with its datasets and searcher ID column."""

    name: str
    channel: str
    raw: Dataset
    enriched: Dataset
    searcher: str

    def summary(
        self, data: Workspace, month: Month, from_enriched: bool = False
    ) -> DataFrame:
        """Count searches and distinct searchers per stemmed query and period.

        The enriched layer has precomputed stems. For the raw layer they are computed here, which needs no other table.
        """

        def with_stem_and_period(df: DataFrame) -> DataFrame:
            period = get_period_label(
                F.col("search_date"), month, KEYWORD_WINDOW[0], RECENT_PERIOD
            )
            return (df if from_enriched else with_keyword_forms(df)).withColumn(
                "period", period
            )

        dataset = self.enriched if from_enriched else self.raw
        days = month.window(*KEYWORD_WINDOW)
        return summarise(
            data,
            dataset,
            days,
            ["keywords_stem", "period"],
            self.searcher,
            prepare=with_stem_and_period,
        )


JOBS = SearchProduct(
    "jobs",
    JOB_SEARCH,
    datasets.RAW_JOB_SEARCHES,
    datasets.ENRICHED_JOB_SEARCHES,
    "usr_id",
)
CVS = SearchProduct(
    "cvs", CV_SEARCH, datasets.RAW_CV_SEARCHES, datasets.ENRICHED_CV_SEARCHES, "emp_id"
)
SEARCH_PRODUCTS = (JOBS, CVS)


def most_searched(
    summaries: Mapping[SearchProduct, DataFrame], limit: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the ``limit`` most searched non-empty stems per search product and period, breaking ties by stem."""
    combined_df = union_labelled(
        "channel", {product.channel: summary for product, summary in summaries.items()}
    )
    queries_df = combined_df.filter(F.col("keywords_stem") != "")
    top_df = top_per_key(
        queries_df,
        ["channel", "period"],
        [F.desc("searches"), "keywords_stem"],
        limit,
        "place",
    )
    return top_df.select(
        "channel", "period", "place", "keywords_stem", "searches", "ids"
    )


def report_job_keywords(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count organic job searches and distinct searchers per stemmed query over three months, year over year."""
    data = Workspace.open(spark, source_dir, lake_dir).stored(
        [JOBS.raw], month.window(*KEYWORD_WINDOW)
    )
    return JOBS.summary(data, month)


def report_cv_keywords(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count CV searches and distinct employers per stemmed query over three months, year over year."""
    data = Workspace.open(spark, source_dir, lake_dir).stored(
        [CVS.raw], month.window(*KEYWORD_WINDOW)
    )
    return CVS.summary(data, month)


def top_keywords(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    month: Month = REPORT_MONTH,
    limit: int = TOP_KEYWORDS,
) -> DataFrame:
    """Return the report's top queries per search product and period."""
    data = Workspace.open(spark, source_dir, lake_dir)
    return most_searched(
        {product: product.summary(data, month) for product in SEARCH_PRODUCTS}, limit
    )
