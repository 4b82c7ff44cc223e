"""Test the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.frames import get_executed_plan, create_df, session_setting
from vagalake.days import Days, Month
from vagalake.functions.times import date_from_partitions
from vagalake.plans.workspace import RECIPES, Workspace
from vagalake.settings import REPORT_MONTH, REPORT_WINDOW
from vagalake.sources import datasets
from vagalake.sources.tables import Sources

OCTOBER = Month(2023, 10).window()


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_plan(dataset, source_dir=awkward_dir) -> str:
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            return get_executed_plan(
                Workspace.open(spark, source_dir).build(dataset, OCTOBER)
            )

    return get_plan


@pytest.mark.parametrize("dataset", RECIPES, ids=str)
def test_loads_avoid_python_udfs_and_keyless_joins(plan_of, dataset):
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoopJoin", plan_of(dataset)
    )


@pytest.mark.parametrize("dataset", RECIPES, ids=str)
def test_codegen_methods_stay_under_jit_size_limit(spark, awkward_dir, capsys, dataset):
    days = REPORT_MONTH.window(*REPORT_WINDOW)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        Workspace.open(spark, awkward_dir).build(dataset, days).where(
            days.covers(date_from_partitions())
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_service_health_scans_log_once_and_prunes_response_body(plan_of):
    plan = plan_of(datasets.RAW_SERVICE_HEALTH)
    assert plan.count("FileScan") == 1
    assert "response_body_custom" not in plan


def test_service_health_date_filter_is_applied_after_aggregation(spark, awkward_dir):
    health_df = Workspace.open(spark, awkward_dir).build(
        datasets.RAW_SERVICE_HEALTH, OCTOBER
    )
    plan = get_executed_plan(health_df.where(OCTOBER.covers(date_from_partitions())))
    post_agg_plan, _, pre_agg_plan = plan.rpartition("HashAggregate")
    assert "make_date" in post_agg_plan and "make_date" not in pre_agg_plan


def test_log_is_filtered_by_date_range_without_parsing_dates(spark, tmp_path):
    # The malformed dates are synthetic test data.
    date_strings = [
        "2024-02-01",
        "2024-02-29",
        "2024-01-31",
        "2024-03-01",
        "2024-02-30",
        "2024-2-01",
        "2024-02-1",
    ]
    date_strings += ["2024-02-01 ", "2024-02-01T", "0000-00-00"]
    rows = [(text, *text.split("-")) for text in date_strings] + [
        ("no day", "2024", "02", None)
    ]
    logs_df = create_df(
        spark, rows, "uri string, year string, month string, day string"
    )
    logs_df.write.parquet(str(tmp_path / "request_logs.parquet"))
    read_logs = Sources(spark, str(tmp_path)).logs
    february = Month(2024, 2).window()

    assert collect_sorted_rows(read_logs(february).select("uri")) == [
        ("2024-02-01",),
        ("2024-02-29",),
    ]
    assert not re.search("cast|RLIKE", get_executed_plan(read_logs(february)))
    assert collect_sorted_rows(
        read_logs(Days.of([date(2024, 2, 29)])).select("uri")
    ) == [("2024-02-29",)]
    assert collect_sorted_rows(read_logs(february.and_all_before()).select("uri")) == [
        ("2024-01-31",),
        ("2024-02-01",),
        ("2024-02-29",),
    ]
    assert read_logs(Days()).isEmpty()


@pytest.mark.parametrize(
    "dataset",
    [datasets.RAW_JOB_SEARCHES, datasets.ENRICHED_CV_SEARCHES, datasets.RAW_STANDOUT],
    ids=str,
)
def test_log_parsing_pushes_down_filters_and_avoids_shuffles(plan_of, dataset):
    plan = plan_of(dataset)
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(status,200\)", plan)


def test_date_filters_are_pushed_down_to_warehouse_scans(plan_of):
    assert "GreaterThanOrEqual(apply_datetime,2023-10-01T00:00)" in plan_of(
        datasets.RAW_APPLIES
    )
    assert "In(date_key," in plan_of(datasets.RAW_CONTACTS)


@pytest.fixture(scope="module")
def partitioned_log_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("partitioned")
    logs_df = Sources(spark, awkward_dir).table("request_logs")
    logs_df.write.partitionBy("year", "month", "day").parquet(
        str(output_dir / "request_logs.parquet")
    )
    return str(output_dir)


def test_date_partitioned_log_uses_partition_pruning(plan_of, partitioned_log_dir):
    plan = plan_of(datasets.RAW_JOB_SEARCHES, partitioned_log_dir)
    assert re.search(r"PartitionFilters: \[.*2023-10-01.*\], Pushed", plan)


def test_date_partitioned_log_loads_in_one_stage_per_layer(
    spark, awkward_dir, partitioned_log_dir
):
    workspace = Workspace.open(spark, partitioned_log_dir).stored()
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    workspace.load(datasets.RAW_CV_SEARCHES)
    workspace.load(datasets.ENRICHED_CV_SEARCHES)
    new_job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    assert [len(tracker.getJobInfo(job_id).stageIds) for job_id in new_job_ids] == [
        1,
        1,
    ]
    assert_matches_spec(
        workspace.read(datasets.ENRICHED_CV_SEARCHES), "enrich_cv_searches", awkward_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_dimension_is_broadcast_only_below_size_threshold(plan_of, monkeypatch):
    assert "SortMergeJoin" not in plan_of(datasets.ENRICHED_APPLIES)
    monkeypatch.setattr("vagalake.sources.tables.BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(datasets.ENRICHED_APPLIES)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir) -> Workspace:
    inputs = [
        datasets.RAW_JOB_SEARCHES,
        datasets.RAW_CONTACTS,
        datasets.ENRICHED_CONTACTS,
        datasets.ENRICHED_APPLIES,
    ]
    return Workspace.open(spark, awkward_dir).stored(inputs, OCTOBER)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("dataset", "history_scans", "most_shuffles"),
    [
        (datasets.ENRICHED_JOB_SEARCHES, 1, 7),
        (datasets.ENRICHED_CONTACTS, 1, 9),
        (datasets.CONTACTS_APPLIES, 0, 4),
    ],
    ids=str,
)
def test_point_in_time_lookups_limit_history_scans_and_shuffles(
    spark, loaded, dataset, history_scans, most_shuffles
):
    """The shuffle count includes the small shuffles of dimension tables."""
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = get_executed_plan(loaded.build(dataset, OCTOBER))
    assert (
        len(re.findall(r"FileScan parquet \[usr_id#\w+,plan_id#", plan))
        == history_scans
    )
    assert (
        len(re.findall(r"\bExchange ", plan.replace("], Exchange", "")))
        <= most_shuffles
    )
