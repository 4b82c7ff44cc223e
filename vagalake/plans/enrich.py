"""The enriched datasets: raw rows with channel, tier, contact type, filter and keyword columns added.

Every lookup has one row per join key, so enrichment neither adds nor drops rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.days import ALL_DAYS, Days
from vagalake.functions.json_text import with_json_fields
from vagalake.functions.keywords import (
    classification_tags,
    normalize_keywords,
    stem_keywords,
)
from vagalake.functions.tiers import paid_flag
from vagalake.functions.times import combine_date_time, date_from_partitions
from vagalake.operators.joins import lookup_join
from vagalake.plans.dimensions import (
    clean_contact_types,
    get_origin_channels,
    get_origin_devices,
    with_tier,
)
from vagalake.plans.subscriptions import get_plans_at_end_of_day
from vagalake.sources.datasets import (
    CV_FILTER_KEYS,
    ENRICHED_APPLIES,
    ENRICHED_ATTEMPTS,
    ENRICHED_CONTACTS,
    ENRICHED_CV_SEARCHES,
    ENRICHED_JOB_SEARCHES,
    JOB_FILTER_KEYS,
    filter_column,
)

LAST_MILLISECOND = timedelta(days=1, milliseconds=-1)
MAX_FILTER_KEYS = 2000


def build_enriched_applies(applies: DataFrame, dim_origin: DataFrame) -> DataFrame:
    """Enrich applications with channel, device channel and tier. An unknown origin gives a null channel."""
    with_channel = applies.join(get_origin_channels(dim_origin), "origin_id", "left")
    with_device = with_channel.join(
        get_origin_devices(dim_origin), ["origin_id", "device_id"], "left"
    )
    return with_tier(with_device).select(*ENRICHED_APPLIES.columns)


def build_enriched_attempts(attempts: DataFrame, dim_origin: DataFrame) -> DataFrame:
    """Enrich attempts with channel and tier."""
    with_channel = attempts.join(get_origin_channels(dim_origin), "origin_id", "left")
    return with_tier(with_channel).select(*ENRICHED_ATTEMPTS.columns)


def build_enriched_contacts(
    contacts: DataFrame, dim_contact_type: DataFrame, contact_plans: DataFrame
) -> DataFrame:
    """Enrich contacts with their cleaned type and the candidate's plan on the contact date, from ``contact_plans``."""
    with_type = contacts.join(
        clean_contact_types(dim_contact_type), "contact_type_key", "left"
    )
    return lookup_join(with_type, contact_plans, ["usr_id", "contact_date"]).select(
        *ENRICHED_CONTACTS.columns
    )


def build_enriched_job_searches(
    searches: DataFrame,
    subscriptions: DataFrame,
    plan_history: DataFrame,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Enrich job searches with filter columns, keyword forms, tags and the user's plan at the partition date's end.

    ``days`` are the searches' partition dates. Plans are looked up once per user and day and joined back on both keys,
    which reduces skew from crawlers. This join runs first, while the rows are still narrow.
    """
    with_date = searches.withColumn("plan_date", date_from_partitions())
    plans = get_plans_at_end_of_day(with_date, subscriptions, plan_history, days)
    with_plan = lookup_join(with_date, plans, ["usr_id", "plan_date"])
    derived_columns = {
        "join_date": combine_date_time(F.col("search_date"), LAST_MILLISECOND),
        "fl_paid_user": paid_flag(F.col("subscription")),
        "query_classification_tags": classification_tags(F.col("query_classification")),
    }
    with_filters = with_json_fields(
        with_plan.withColumns(derived_columns), "filters", JOB_FILTER_KEYS
    )
    return with_keyword_forms(with_filters).select(*ENRICHED_JOB_SEARCHES.columns)


def build_enriched_cv_searches(searches: DataFrame) -> DataFrame:
    """Enrich CV searches with filter columns and keyword forms."""
    with_filters = with_json_fields(searches, "filters", CV_FILTER_KEYS)
    return with_keyword_forms(with_filters).select(*ENRICHED_CV_SEARCHES.columns)


def collect_filter_keys(searches: DataFrame) -> set[str]:
    """Collect the top-level keys of ``filters``. Raise ``ValueError`` above the ``MAX_FILTER_KEYS`` column limit."""
    keys = (
        searches.select(F.explode(F.json_object_keys("filters")))
        .distinct()
        .take(MAX_FILTER_KEYS + 1)
    )
    if len(keys) > MAX_FILTER_KEYS:
        raise ValueError(
            f"The searches carry over {MAX_FILTER_KEYS} filter keys; load them without every_filter_key."
        )
    return {key for (key,) in keys}


def with_filter_columns(searches: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add a string column for each of the given undeclared filter keys."""
    return with_json_fields(searches, "filters", keys, filter_column)


def with_keyword_forms(df: DataFrame, column: str = "keywords") -> DataFrame:
    """Add ``<column>_norm`` and ``<column>_stem``. Both are row-level expressions, so no shuffle is needed."""
    normalized = df.withColumn(f"{column}_norm", normalize_keywords(F.col(column)))
    return normalized.withColumn(
        f"{column}_stem", stem_keywords(F.col(f"{column}_norm"))
    )
