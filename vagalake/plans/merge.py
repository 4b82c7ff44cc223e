"""Merged datasets that attribute contacts to applications and applications to searches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.functions.times import date_to_partitions
from vagalake.functions.values import parse_canonical_id
from vagalake.operators.joins import asof_join
from vagalake.sources.datasets import APPLIES_SEARCHES, CONTACTS_APPLIES, DAY_COLUMNS

CANDIDATE_JOB_KEYS = ["usr_id", "vag_id"]

# Attribution window: the maximum time between a search and an application attributed to it.
SEARCH_LOOKBACK = timedelta(hours=24)


def join_contacts_to_applies(contacts: DataFrame, applies: DataFrame) -> DataFrame:
    """Join each contact to the candidate's latest application to that job on or before the contact date, if any."""
    apply_columns = [
        "apply_id",
        "apply_datetime",
        "apply_date",
        "report_channel",
        "subscription",
    ]
    attributed = asof_join(
        contacts.select(
            "contact_id", *CANDIDATE_JOB_KEYS, "emp_id", "contact_date", *DAY_COLUMNS
        ),
        applies.select(*CANDIDATE_JOB_KEYS, *apply_columns),
        CANDIDATE_JOB_KEYS,
        left_time="contact_date",
        right_time="apply_date",
        prefer=[
            F.desc("apply_datetime"),
            F.desc("apply_id"),
            F.asc_nulls_last("report_channel"),
            F.asc_nulls_last("subscription"),
        ],
    )
    return attributed.select(*CONTACTS_APPLIES.columns)


def impressions(searches: DataFrame) -> DataFrame:
    """Explode searches into one row per job shown, with its ``vag_id`` and 1-based ``result_rank``.

    Searches with a null candidate id or timestamp are dropped.
    """
    return (
        searches.dropna(subset=["usr_id", "search_datetime"])
        .select(
            "*", F.posexplode(F.split("jobids", ",")).alias("result_rank", "vag_id")
        )
        .withColumns(
            {
                "result_rank": F.col("result_rank") + 1,
                "vag_id": parse_canonical_id(F.col("vag_id")),
            }
        )
        .drop("jobids")
    )


def join_applies_to_searches(
    applies: DataFrame, searches: DataFrame, lookback: timedelta = SEARCH_LOOKBACK
) -> DataFrame:
    """Join each application to the candidate's latest search that showed the job within the ``lookback`` window."""
    attributed = asof_join(
        applies.select("apply_id", "apply_datetime", *CANDIDATE_JOB_KEYS)
        .dropna()
        .distinct(),
        impressions(searches).select(
            *CANDIDATE_JOB_KEYS, "search_datetime", "keywords", "result_rank"
        ),
        CANDIDATE_JOB_KEYS,
        left_time="apply_datetime",
        right_time="search_datetime",
        prefer=["result_rank", F.asc_nulls_last("keywords")],
    )
    within_lookback = attributed.filter(
        F.col("apply_datetime") <= F.col("search_datetime") + F.lit(lookback)
    )
    return within_lookback.withColumns(
        date_to_partitions(F.col("apply_datetime"))
    ).select(*APPLIES_SEARCHES.columns)
