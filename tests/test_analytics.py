"""Tests for the analytics queries, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.comparing import collect_sorted_rows
from tests.frames import create_arrow_table
from vagalake.analytics import (
    ads,
    applications,
    demand,
    monitoring,
    searches,
    subscribers,
)
from vagalake.plans import health, loads
from vagalake.sources.tables import SCHEMAS

MARCH = date(2024, 3, 1)
DIM_DATE_ROWS = [
    {"date_key": day, "cal_date": MARCH.replace(day=day)} for day in range(1, 32)
]


def at(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, second)


def request(
    engine: str,
    local_time: datetime,
    status: str = "200",
    filed: date | None = None,
    **columns,
) -> dict:
    """Build a request log row timestamped in São Paulo time (UTC-3)."""
    year, month, day = str(filed or local_time.date()).split("-")
    time_columns = {
        "log_ts": f"{local_time.isoformat()}-03:00",
        "year": year,
        "month": month,
        "day": day,
    }
    serialized = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in columns.items()
    }
    return (
        {"engine": engine, "appname": engine, "status": status}
        | time_columns
        | serialized
    )


def job_search(
    user_id: int | None,
    local_time: datetime,
    keywords: str = "",
    filters: dict | None = None,
    **kwargs,
) -> dict:
    body = {
        "user": {"candidate_id": user_id},
        "api": {"origin": "web_search", "service": "search"},
        "query": {"keywords": keywords, "filters": {"jobs": filters}},
    }
    solr_results = {"x_solr_jobids": "1", "x_solr_numresults": {"jobAds": 1}}
    return request(
        "job-search",
        local_time,
        uri="/1.0/search/jobs",
        request_body=body,
        **solr_results,
        **kwargs,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on source tables containing only the given rows. Unspecified columns are null."""

    def run_query(query, **tables: list[dict]) -> list[tuple]:
        for name, schema in SCHEMAS.items():
            columns = StructType.fromDDL(schema).names
            rows = [tuple(map(row.get, columns)) for row in tables.get(name, ())]
            pq.write_table(
                create_arrow_table(rows, schema), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def test_funnel_counts_only_in_order_events(run):
    # Four users attempted to apply: 1 applied too early, 2 was contacted too early, 3 converted, 4 never applied.
    attempts = [
        {"attempt_id": n, "apply_attempt_datetime": at(5), "usr_id": n, "vag_id": 9}
        for n in (1, 2, 3, 3, 4)
    ]
    apply_times = {1: at(5, 11, 59, 59), 2: at(7), 3: at(5)}
    assert run(
        applications.apply_funnel,
        attempts_src=attempts,
        applies_src=[
            {"apply_id": n, "apply_datetime": time, "usr_id": n, "vag_id": 9}
            for n, time in apply_times.items()
        ],
        contacts_src=[
            {"contact_id": n, "usr_id": n, "vag_id": 9, "date_key": 5}
            for n in (1, 2, 3, 4)
        ],
        dim_date=DIM_DATE_ROWS,
    ) == [(MARCH, "Indefinido", 4, 2, 1, 0.5, 0.5)]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(run):
    keywords_by_time = {at(4, 23, 45): "a", at(5, 0, 15): "A", at(5, 0, 45, 1): "a"}
    applies = [
        (1, at(5, 0, 45)),
        (1, at(5, 0, 45)),
        (2, at(4, 23, 44, 59)),
        (3, at(5, 1, 15, 2)),
    ]
    assert run(
        searches.search_sessions,
        request_logs=[
            job_search(7, time, text) for time, text in keywords_by_time.items()
        ]
        + [job_search(None, at(4))],
        applies_src=[
            {"apply_id": apply_id, "apply_datetime": time, "usr_id": 7}
            for apply_id, time in applies
        ],
    ) == [
        (7, at(4, 23, 45), at(5, 0, 15), 2, 2, 1),
        (7, at(5, 0, 45, 1), at(5, 0, 45, 1), 1, 1, 0),
    ]


def test_tier_transitions_compare_month_ends(run):
    far_past = datetime(2020, 1, 1)
    far_future = datetime(2099, 1, 1)
    plans = [(1, "Basic"), (2, "Pro+")]
    periods = [
        (7, 1, datetime(2024, 2, 10), at(10)),
        (7, 2, at(10), far_future),
        (8, 2, at(2), at(31, 23, 59, 58)),
    ]
    assert run(
        subscribers.tier_transitions,
        plan_history=[
            {
                "plan_key": n,
                "plan_id": n,
                "user_plan": name,
                "user_plan_price": 9.0,
                "valid_from": far_past,
                "valid_to": far_future,
            }
            for n, name in plans
        ],
        subscription_history=[
            dict(zip(["usr_id", "plan_id", "valid_from", "valid_to"], period))
            for period in periods
        ],
    ) == [
        (date(2024, 2, 29), None, "Pro Básico", 1),
        (date(2024, 3, 31), "Pro Básico", "Pro+", 1),
    ]


def test_live_spell_ends_when_ad_is_absent_but_not_when_snapshot_is_missing(run):
    active_days_by_ad = {1: (1, 1, 3, 5), 2: (4,)}
    snapshots = [
        {"vag_id": ad, "snapshot_date_key": day}
        for ad, days in active_days_by_ad.items()
        for day in days
    ]
    assert run(
        ads.job_live_spells, active_jobs_src=snapshots, dim_date=DIM_DATE_ROWS
    ) == [
        (1, 1, MARCH, date(2024, 3, 3), 2, False),
        (1, 2, date(2024, 3, 5), date(2024, 3, 5), 1, True),
        (2, 1, date(2024, 3, 4), date(2024, 3, 4), 1, False),
    ]


def test_incident_requires_five_errors_and_over_3x_baseline_rate(run):
    errors_by_day = {1: 2, 2: 6, 3: 13}
    logs = [
        request("similar-jobs", at(day), "503" if n < count else "200")
        for day, count in errors_by_day.items()
        for n in range(20)
    ]
    assert [
        row[2:] for row in run(monitoring.service_incidents, request_logs=logs)
    ] == [
        (20, 2, 0.1, None, False),
        (20, 6, 0.3, 0.1, False),
        (20, 13, 0.65, 0.2, True),
    ]


def test_bot_detection_requires_many_distinct_days_and_hours(run):
    crawler_logs = [job_search(1, at(day, hour=day)) for day in range(1, 17)]
    same_hour_logs = [job_search(2, at(day)) for day in range(1, 25)]
    same_day_logs = [job_search(3, at(1, hour)) for hour in range(24)]
    assert run(
        monitoring.automated_searchers,
        request_logs=crawler_logs + same_hour_logs + same_day_logs,
    ) == [(MARCH, 1, 16, 16, 16, 0.25)]


def test_arrival_delay_shares_are_cumulative_per_source(run):
    applies = [
        {"apply_id": 1, "apply_datetime": at(1, 23), "loaded_at": at(day, 23)}
        for day in (1, 1, 1, 4)
    ]
    late_search = job_search(1, at(1), filed=date(2024, 3, 3))
    assert run(
        monitoring.arrival_delays, applies_src=applies, request_logs=[late_search]
    ) == [
        ("applies", 0, 3, 0.75),
        ("applies", 3, 1, 1.0),
        ("job searches", 2, 1, 1.0),
    ]


def test_computes_rank_gain_per_standout_level(run):
    positions = [
        {"non-paying_position": free, "position": {"200": paid}}
        for free, paid in [(90, 2), (6, 4), (None, 1)]
    ]
    rank_request = request(
        "cv-position",
        at(4),
        uri="/cv_rank_position/",
        request_body={},
        response_body_custom={"positions": positions},
    )
    assert run(searches.standout_gain, request_logs=[rank_request]) == [
        (MARCH, "200", 2, 3.0, 45.0, 1)
    ]


def test_search_is_counted_once_per_filter_value(run):
    logs = [
        job_search(1, at(4), filters={"city": [5, 5, 6], "unset": None}),
        job_search(1, at(5), filters={"city": 5}),
    ]
    assert run(demand.filter_value_demand, request_logs=logs) == [
        ("jobs", "city", "5", 2, 1, 0),
        ("jobs", "city", "6", 1, 1, 0),
    ]


def test_audit_compares_period_with_max_end_of_prior_periods(run):
    microsecond = timedelta(microseconds=1)
    periods = [
        (at(1), at(9)),
        (at(1), at(9)),
        (at(2), at(3)),
        (at(9), at(10)),
        (at(10) + microsecond, at(11)),
    ]
    periods += [(at(4), None), (at(20), at(19)), (at(21), at(21))]
    history = [
        {"usr_id": 7, "valid_from": start, "valid_to": end} for start, end in periods
    ]
    assert [
        row[1:]
        for row in run(
            subscribers.subscription_history_audit, subscription_history=history
        )
    ] == [
        ("empty", 1, 1, 0),
        ("endless", 1, 1, 0),
        ("gap", 1, 1, 0),
        ("ok", 2, 1, 1),
        ("overlap", 1, 1, 0),
        ("reversed", 1, 1, 0),
    ]


def test_json_body_with_trailing_data_yields_no_fields(run):
    # The request bodies are deliberately corrupted.
    valid_logs = [
        job_search(1, at(4)),
        request("recs-hirer", at(4), request_body={"context": {"origin": "rp-light"}}),
    ]
    logs = [
        row | {"request_body": row["request_body"] + suffix}
        for row in valid_logs
        for suffix in ("", ',"x":1')
    ]
    assert len(run(loads.extract_job_searches, request_logs=logs)) == 1
    assert [
        row[2:] for row in run(health.service_status_hits, request_logs=logs[2:])
    ] == [("rp-light", "200", 1), (None, "200", 1)]
