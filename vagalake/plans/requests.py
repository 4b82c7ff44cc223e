"""Raw datasets parsed from the JSON bodies in the request log: searches and CV ranks.

Rows keep the partition date of their source log record, so reloading a day of the log overwrites exactly that
partition. The local date of the request is stored in a separate column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagalake.functions.json_text import (
    extract_nested_object,
    quote_fractions,
    with_parsed_json,
)
from vagalake.functions.times import lake_day, local_time, date_from_partitions
from vagalake.functions.values import is_true
from vagalake.settings import DEFAULT_LOG_SETTINGS, LogSettings
from vagalake.sources.datasets import DAY_COLUMNS

# Leaf fields are read as strings and cast afterwards, because ids appear both quoted and unquoted.
JOB_SEARCH_REQUEST_SCHEMA = """
    user struct<candidate_id string>, api struct<origin string, service string>, browser struct<device string>,
    query struct<keywords string, filters struct<jobs string>>
"""
CV_SEARCH_REQUEST_SCHEMA = """
    user struct<id string, company struct<id string, subscriptions array<struct<id string, name string>>>>,
    api struct<origin string>, query struct<keywords string, filters struct<cvs string>>
"""
CV_SEARCH_RESPONSE_SCHEMA = (
    "cvs array<struct<cv_id string, usr_id string, standoutLevel string>>"
)
RANK_RESPONSE_SCHEMA = """
    positions array<struct<
        job_id string, candidate_id string, cv_profile_id string,
        paying_position string, `non-paying_position` string, score string,
        position struct<`100` string, `200` string, `300` string, `400` string>,
        label string, total_of_cvs string>>,
    errors array<struct<job_id string, error_id string>>
"""
STANDOUT_LEVELS = ("100", "200", "300", "400")
PREMIUM_FILTER = "is_premium_job_ad"

# Fast path for the job search's usual format of a positive result count. Only other formats need JSON parsing.
RESULT_COUNT_PATTERN = r'^\{"jobAds":[1-9]\d{0,17}\}\z'

# Layout of the 63-bit row id: partition date (wraps after 89 years), Spark partition id, row index in that partition.
DAY_BITS, TASK_BITS, ROW_BITS = 15, 22, 26


def job_searches(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Parse candidate job searches that returned results, including anonymous and premium ones. Supports streaming."""
    successful = _filter_successful_requests(
        logs,
        (F.col("engine") == settings.job_search) & (F.col("uri") == "/1.0/search/jobs"),
    )
    requests = with_parsed_json(
        _filter_searches_with_results(successful),
        "request",
        F.col("request_body"),
        JOB_SEARCH_REQUEST_SCHEMA,
    ).filter(
        (F.col("request.api.service") == "search")
        & F.col("request.api.origin").isin(*settings.job_search_origins)
    )
    subscriber_flag = F.lower("x_is_subscriber")
    searches = requests.select(
        F.col("request.user.candidate_id").try_cast("bigint").alias("usr_id"),
        F.when(subscriber_flag.isin("true", "1"), True)
        .when(subscriber_flag.isin("false", "0"), False)
        .alias("is_subscriber"),
        F.col("x_solr_jobids").alias("jobids"),
        local_time(F.col("log_ts"), settings.time_zone).alias("search_datetime"),
        F.col("x_query_classification").alias("query_classification"),
        "request.query.keywords",
        _extract_filters("jobs"),
        "request.api.origin",
        F.col("request.browser.device").alias("browser_device"),
        *DAY_COLUMNS,
    )
    filters = F.col("filters")
    is_premium = is_true(
        filters.contains(PREMIUM_FILTER)
        & (F.get_json_object(filters, f"$.{PREMIUM_FILTER}") == "true")
    )
    return searches.withColumns(
        {"is_pja": is_premium.cast("int"), "search_date": F.to_date("search_datetime")}
    )


def cv_searches(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Parse recruiter CV searches and the CVs returned, including searches with no results. Supports streaming."""
    is_cv_search = (F.col("appname") == settings.cv_search) & F.col("uri").endswith(
        "/1.0/resumes/search"
    )
    requests = with_parsed_json(
        _filter_successful_requests(logs, is_cv_search),
        "request",
        F.col("request_body"),
        CV_SEARCH_REQUEST_SCHEMA,
    )
    requests = requests.filter(
        F.col("request.api.origin").isin(*settings.cv_search_origins)
    )
    searches = with_parsed_json(
        requests, "response", F.col("response_body_custom"), CV_SEARCH_RESPONSE_SCHEMA
    ).select(
        local_time(F.col("log_ts"), settings.time_zone).alias("search_datetime"),
        "request.api.origin",
        F.col("request.user.id").try_cast("bigint").alias("recruiter_id"),
        F.col("request.user.company.id").try_cast("bigint").alias("emp_id"),
        F.col("request.user.company.subscriptions.name").alias("emp_plans"),
        F.col("request.user.company.subscriptions.id").alias("emp_plan_ids"),
        "request.query.keywords",
        _extract_filters("cvs"),
        F.col("x_solr_numresults").try_cast("int").alias("num_cvs"),
        F.col("response.cvs.cv_id").alias("cv_ids"),
        F.col("response.cvs.usr_id").alias("usr_ids"),
        F.col("response.cvs.standoutLevel").alias("usr_standout_level_ids"),
        *DAY_COLUMNS,
    )
    has_filters = is_true(F.col("filters") != "{}")
    return searches.withColumns(
        {
            "has_filters": has_filters.cast("int"),
            "search_date": F.to_date("search_datetime"),
        }
    )


def parse_resume_ranks(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Explode rank responses into one row per candidate and job. Rows from one request share a ``request_id``."""
    is_rank_request = (F.col("engine") == settings.cv_ranking) & (
        F.col("uri") == "/cv_rank_position/"
    )
    requests = _filter_successful_requests(
        logs, is_rank_request & F.col("request_body").isNotNull()
    )
    requests = with_parsed_json(
        requests, "request", F.col("request_body"), "origin string"
    )
    requests = with_parsed_json(
        requests,
        "response",
        quote_fractions(F.col("response_body_custom")),
        RANK_RESPONSE_SCHEMA,
    )
    requests = with_row_id(requests, "request_id").select(
        "request_id",
        local_time(F.col("log_ts"), settings.time_zone).alias("standout_datetime"),
        date_from_partitions().cast("string").alias("daystamp"),
        "request.origin",
        F.col("response.errors.job_id").alias("job_ids_error"),
        F.col("response.errors.error_id").alias("erro_ids"),
        "response.positions",
        *DAY_COLUMNS,
    )
    column_renames = {
        "candidate_id": "user_id",
        "cv_profile_id": "profile_id",
        "non-paying_position": "non_paying_position",
        "total_of_cvs": "total_cvs",
    }
    return (
        requests.select("*", F.inline("positions"))
        .withColumnsRenamed(column_renames)
        .withColumns(
            {f"position_{level}": F.col("position")[level] for level in STANDOUT_LEVELS}
        )
        .withColumn("standout_date", F.to_date("standout_datetime"))
        .drop("positions", "position")
    )


def with_row_id(df: DataFrame, id_col: str = "aux_id") -> DataFrame:
    """Add a surrogate key to log rows, which have no id and may be exact duplicates, without a shuffle or sort.

    The id encodes the partition date, so it is also unique across loads of different days. Call this before any
    shuffle, so that a retried task reads the same rows in the same order and assigns the same ids.
    """
    partition_id = F.spark_partition_id().cast("bigint")
    row_index = F.col(id_col) - F.shiftleft(partition_id, 33)
    day_index = F.pmod(F.unix_date(date_from_partitions()), F.lit(2**DAY_BITS)).cast(
        "bigint"
    )
    packed_id = (
        F.shiftleft(day_index, TASK_BITS + ROW_BITS)
        + F.shiftleft(partition_id, ROW_BITS)
        + row_index
    )
    overflow_error = F.raise_error(
        "Row ids ran out: load fewer days at once, or read the log in smaller splits."
    )
    row_id = F.when(
        (partition_id < 2**TASK_BITS) & (row_index < 2**ROW_BITS), packed_id
    ).otherwise(overflow_error)
    return df.withColumn(id_col, F.monotonically_increasing_id()).withColumn(
        id_col, row_id
    )


def filter_valid_partition_dates(logs: DataFrame) -> DataFrame:
    """Keep requests with a valid partition date, and cast its year, month and day columns to integers."""
    return logs.filter(lake_day().isNotNull()).withColumns(
        {name: F.col(name).try_cast("int") for name in DAY_COLUMNS}
    )


def _extract_filters(search_type: str) -> Column:
    return extract_nested_object(
        F.col("request_body"), F.col("request"), ["query", "filters", search_type]
    ).alias("filters")


def _filter_successful_requests(logs: DataFrame, endpoint_filter: Column) -> DataFrame:
    return filter_valid_partition_dates(
        logs.filter(endpoint_filter & (F.col("status") == "200"))
    )


def _filter_searches_with_results(searches: DataFrame) -> DataFrame:
    """Keep job searches with both a non-empty job id list and a positive result count."""
    count_json = F.col("x_solr_numresults")
    non_empty = searches.filter("x_solr_jobids != ''").withColumn(
        "plain", count_json.rlike(RESULT_COUNT_PATTERN)
    )
    parsed = with_parsed_json(
        non_empty, "found", F.when(~F.col("plain"), count_json), "jobAds string"
    )
    return parsed.filter(
        F.col("plain") | (F.col("found.jobAds").try_cast("decimal(38,6)") > 0)
    )
