"""Lake dataset definitions and schemas.

In column names, ``usr`` is a candidate, ``vag`` a job ad, ``emp`` an employer, and ``cur`` or ``cv`` a CV.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

DAY_COLUMNS = ("year", "month", "day")
DAY_SCHEMA = "year int, month int, day int"

# Surrogate IDs generated at load time. They may change when a day is reloaded.
GENERATED_IDS = ("aux_id", "request_id")

# Search filter keys that are extracted into separate columns in the enriched layer.
JOB_FILTER_KEYS = (
    "city_id contract_type_id exclude_aggregator hierarchical_level_id is_premium_job_ad ppd_profile_id "
    "professional_area_id recency_in_days region_id salary_range_id segment_id state_id work_model"
).split()
CV_FILTER_KEYS = (
    "age_id city_id country_id disability_profile_id filter_query gender geolocation hierarchical_level_id "
    "is_employed languages professional_area_id profile_id region_id salary_range_id state_id updated_date zone"
).split()

# Column name prefixes for undeclared filter keys. Keys matching [a-z0-9_]+ are used as is; others are hex-encoded.
PLAIN_KEY_PREFIX = "filter__"
HEX_KEY_PREFIX = "filter_hex_"


def filter_column(key: str) -> str:
    """Return the column name for an undeclared filter key.

    Names are case-insensitively unique and never collide with declared columns.
    """
    return (
        PLAIN_KEY_PREFIX + key
        if re.fullmatch("[a-z0-9_]+", key)
        else HEX_KEY_PREFIX + key.encode().hex()
    )


def parse_filter_key(column: str) -> str | None:
    """Return the key encoded by :func:`filter_column`, or ``None`` if the column has no filter prefix."""
    if column.startswith(HEX_KEY_PREFIX):
        return bytes.fromhex(column.removeprefix(HEX_KEY_PREFIX)).decode()
    return (
        column.removeprefix(PLAIN_KEY_PREFIX)
        if column.startswith(PLAIN_KEY_PREFIX)
        else None
    )


@dataclass(frozen=True)
class Dataset:
    """A lake table, stored under ``<layer>/<name>/year=/month=/day=``.

    Attributes:
        date_column: the event date column. For log rows, the event date may differ from the partition date.
        measure: the name of the row count metric in summaries.
        schema: a DDL string of comma-separated ``name type`` pairs.
        filed_by_date: whether the partition date always matches ``date_column``.
    """

    layer: str
    name: str
    date_column: str
    measure: str
    schema: str
    filed_by_date: bool = False

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def enriched(self, *extra_fields: str) -> Dataset:
        """Return the enriched-layer dataset of the same name, with ``extra_fields`` appended to the schema."""
        return replace(
            self, layer="enriched", schema=", ".join([self.schema, *extra_fields])
        )


RAW_APPLIES = Dataset(
    layer="raw",
    name="applies",
    date_column="apply_date",
    measure="applies",
    schema="apply_id bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint, origin_id bigint, "
    f"user_plan string, user_plan_price double, device_id bigint, score double, apply_date date, {DAY_SCHEMA}",
    filed_by_date=True,
)
RAW_ATTEMPTS = Dataset(
    layer="raw",
    name="apply-attempts",
    date_column="apply_attempt_date",
    measure="apply_attempts",
    schema="attempt_id bigint, apply_attempt_datetime timestamp_ntz, usr_id bigint, vag_id bigint, "
    "origin_id bigint, user_plan string, user_plan_price double, device_id bigint, apply_score double, "
    f"apply_attempt_date date, {DAY_SCHEMA}",
    filed_by_date=True,
)
RAW_CONTACTS = Dataset(
    layer="raw",
    name="contacts",
    date_column="contact_date",
    measure="contacts",
    schema="contact_id bigint, usr_id bigint, vag_id bigint, emp_id bigint, recruiter_id bigint, "
    f"contact_type_key bigint, cur_id bigint, contact_date date, {DAY_SCHEMA}",
    filed_by_date=True,
)
RAW_POSTINGS = Dataset(
    layer="raw",
    name="job-postings",
    date_column="job_posting_date",
    measure="job_postings",
    schema=f"vag_id bigint, emp_id bigint, job_posting_date date, organisation string, {DAY_SCHEMA}",
    filed_by_date=True,
)
RAW_ACTIVE_JOBS = Dataset(
    layer="raw",
    name="active-jobs",
    date_column="job_active_date",
    measure="active_jobs",
    schema="vag_id bigint, organisation string, entry_date_key bigint, activation_date_key bigint, "
    f"job_active_date date, entry_date date, activation_date date, {DAY_SCHEMA}",
    filed_by_date=True,
)
RAW_JOB_SEARCHES = Dataset(
    layer="raw",
    name="job-organic-logged-searches",
    date_column="search_date",
    measure="searches",
    schema="usr_id bigint, is_subscriber boolean, jobids string, is_pja int, search_datetime timestamp_ntz, "
    "query_classification string, keywords string, filters string, origin string, browser_device string, "
    f"search_date date, aux_id bigint, {DAY_SCHEMA}",
)
RAW_CV_SEARCHES = Dataset(
    layer="raw",
    name="cv-organic-logged-searches",
    date_column="search_date",
    measure="searches",
    schema="search_datetime timestamp_ntz, origin string, recruiter_id bigint, emp_id bigint, "
    "emp_plans array<string>, emp_plan_ids array<string>, keywords string, has_filters int, filters string, "
    "num_cvs int, cv_ids array<string>, usr_ids array<string>, usr_standout_level_ids array<string>, "
    f"search_date date, aux_id bigint, {DAY_SCHEMA}",
)
RAW_STANDOUT = Dataset(
    layer="raw",
    name="standout",
    date_column="standout_date",
    measure="standouts",
    schema="request_id bigint, standout_datetime timestamp_ntz, daystamp string, origin string, job_id string, "
    "user_id string, profile_id string, paying_position string, non_paying_position string, score string, "
    "position_100 string, position_200 string, position_300 string, position_400 string, label string, "
    "total_cvs string, job_ids_error array<string>, erro_ids array<string>, standout_date date, "
    f"aux_id bigint, {DAY_SCHEMA}",
)
RAW_SERVICE_HEALTH = Dataset(
    layer="raw",
    name="logs-health-check",
    date_column="log_date",
    measure="status_hits",
    schema=f"log_date date, channel string, status_label string, status_hit bigint, {DAY_SCHEMA}",
    filed_by_date=True,
)

ENRICHED_APPLIES = RAW_APPLIES.enriched(
    "report_channel string, apply_device_channel string, subscription string"
)
ENRICHED_ATTEMPTS = RAW_ATTEMPTS.enriched("report_channel string, subscription string")
ENRICHED_CONTACTS = RAW_CONTACTS.enriched(
    "contact_type_id int, descricao string, origem string",
    "user_plan string, user_plan_price double, subscription string",
)
ENRICHED_JOB_SEARCHES = RAW_JOB_SEARCHES.enriched(
    *(f"{key} string" for key in JOB_FILTER_KEYS),
    "keywords_norm string, keywords_stem string, join_date timestamp_ntz",
    "plan_id bigint, user_plan string, user_plan_price double, subscription string, fl_paid_user int",
    "query_classification_tags string",
)
ENRICHED_CV_SEARCHES = RAW_CV_SEARCHES.enriched(
    *(f"{key} string" for key in CV_FILTER_KEYS),
    "keywords_norm string, keywords_stem string",
)
DECLARED_FILTER_KEYS = {
    ENRICHED_JOB_SEARCHES: JOB_FILTER_KEYS,
    ENRICHED_CV_SEARCHES: CV_FILTER_KEYS,
}

CONTACTS_APPLIES = Dataset(
    layer="merged",
    name="contacts-applies",
    date_column="contact_date",
    measure="contacts",
    schema="contact_id bigint, usr_id bigint, vag_id bigint, emp_id bigint, contact_date date, apply_id bigint, "
    f"apply_date date, report_channel string, subscription string, {DAY_SCHEMA}",
    filed_by_date=True,
)
APPLIES_SEARCHES = Dataset(
    layer="merged",
    name="applies-searches",
    date_column="apply_datetime",
    measure="applies",
    schema="apply_id bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint, "
    f"search_datetime timestamp_ntz, keywords string, result_rank int, {DAY_SCHEMA}",
)

# Rows are stored in the partition for the first day of their month.
CANDIDATE_MONTHS = Dataset(
    layer="merged",
    name="candidate-months",
    date_column="month_start",
    measure="candidates",
    schema="usr_id bigint, month_start date, searches bigint, attempts bigint, applies bigint, contacts bigint, "
    f"impressions bigint, jobs_applied bigint, employers bigint, active_days int, subscription string, {DAY_SCHEMA}",
    filed_by_date=True,
)
