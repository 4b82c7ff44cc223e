"""Test custom summaries. The standard summaries are compared with their SQL specs separately."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

import pytest

from tests.comparing import collect_sorted_rows, get_expected_rows
from tests.frames import create_df
from vagalake.cli import main
from vagalake.days import Month
from vagalake.plans.workspace import Workspace
from vagalake.reports.summaries import Lookup, report_contacts, summarise
from vagalake.sources import datasets

MARCH = Month(2024, 3).window()


def test_summary_groups_by_custom_lookup_column(spark, awkward_dir):
    sectors = {1: "retail", 2: "retail", 3: "health"}
    applicants_by_sector = defaultdict(list)
    for row in get_expected_rows("extract_applies", awkward_dir):
        if row["apply_date"] in MARCH:
            applicants_by_sector[sectors.get(row["vag_id"])].append(row["usr_id"])

    lookup_df = create_df(spark, sectors.items(), "vag_id bigint, sector string")
    workspace = Workspace.open(spark, awkward_dir)
    summary_df = summarise(
        workspace,
        datasets.RAW_APPLIES,
        MARCH,
        ["sector"],
        lookup=Lookup(lookup_df, "vag_id"),
    )
    assert set(collect_sorted_rows(summary_df)) == {
        (sector, len(ids), len(set(ids)), len(ids) / len(set(ids)))
        for sector, ids in applicants_by_sector.items()
    }


def test_grouping_by_day_requires_year_and_month(spark, awkward_dir):
    with pytest.raises(ValueError, match="needs year and month"):
        summarise(
            Workspace.open(spark, awkward_dir), datasets.RAW_APPLIES, MARCH, ["day"]
        )


def test_blocking_all_employers_keeps_contacts_with_null_employer(spark, awkward_dir):
    def count_contacts(blocked_ids: list[int]) -> int:
        return (
            report_contacts(spark, awkward_dir, blocked_employers=blocked_ids)
            .groupBy()
            .sum("contacts")
            .first()[0]
        )

    default_count = sum(
        row["contacts"] for row in get_expected_rows("report_contacts", awkward_dir)
    )
    assert 0 < count_contacts([10, 11, 12, 901]) < default_count < count_contacts([])


@pytest.fixture
def requested(spark, awkward_dir, tmp_path):
    """Provide a function that runs one CLI request against a lake of five job postings and returns the output rows."""
    postings = [
        (1, 10, 1, "API"),
        (2, 10, 1, "API"),
        (3, 11, 1, "Interno"),
        (4, None, 3, "API"),
        (5, 12, 3, None),
    ]
    rows = [
        (job_id, employer_id, date(2024, 2, day), channel, 2024, 2, day)
        for job_id, employer_id, day, channel in postings
    ]
    lake = Workspace.open(spark, awkward_dir, str(tmp_path / "lake")).lake
    lake.write(
        datasets.RAW_POSTINGS, create_df(spark, rows, datasets.RAW_POSTINGS.schema)
    )

    def run_request(command: str, **request) -> list[tuple]:
        (tmp_path / "requests.json").write_text(
            json.dumps(
                [
                    {"name": "ads", "dataset": "job-postings", "month": "2024-02"}
                    | request
                ]
            )
        )
        options = f"--lake {tmp_path}/lake --requests {tmp_path}/requests.json --output {tmp_path}/tables"
        main([command, "--sources", awkward_dir, *options.split()])
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/tables/ads"))

    return run_request


def test_summary_request_filters_then_counts_all_lookup_matches_on_differently_named_key(
    spark, requested, tmp_path
):
    sectors = [
        (10, "retail"),
        (10, "retail"),
        (10, "health"),
        (11, "retail"),
        (None, "never matched"),
    ]
    create_df(spark, sectors, "company bigint, sector string").write.parquet(
        f"{tmp_path}/sectors.parquet"
    )
    lookup_options = {
        "lookup": f"{tmp_path}/sectors.parquet",
        "lookup_key": "company",
        "lookup_on": "emp_id",
    }
    rows = requested(
        "summary",
        groups=["sector"],
        id_column="vag_id",
        only={"organisation": ["API"]},
        **lookup_options,
    )
    assert rows == [("health", 2, 2, 1.0), ("retail", 4, 2, 2.0), (None, 1, 1, 1.0)]


def test_chart_request_uses_custom_grain_and_labels_and_overwrites_on_rerun(requested):
    daily_rows = requested("chart", category="organisation", daily=True, decimals=0)
    assert len(daily_rows) == 4 + 27 * 3
    assert daily_rows[2] == (
        date(2024, 2, 2),
        "Atual",
        "API",
        0,
        None,
        0,
        None,
        None,
        "0",
    )
    assert requested("chart", category="emp_id", decimals=2, min_share=0.25)[:2] == [
        (date(2024, 2, 1), "Atual", "10", 2, 0.4, 5, "40%", "2.0", "5.0"),
        (date(2024, 2, 1), "Atual", "11", 1, 0.2, 5, None, None, "5.0"),
    ]


def test_summary_logs_days_missing_from_lake(requested, caplog):
    assert requested("summary", groups=[], id_column="emp_id") == [(5, 4, 1.25)]
    assert (
        "raw/job-postings lacks 27 of the 29 days asked for: 2024-02-02, 2024-02-04..2024-02-29"
        in caplog.text
    )
