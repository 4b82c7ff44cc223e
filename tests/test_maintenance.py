"""Tests for in-place lake maintenance (compaction, erasure, new filter columns, monthly tables) and quality checks."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.frames import get_executed_plan, get_file_mtimes, create_df
from vagalake.days import ALL_DAYS, Days, Month
from vagalake.plans import compaction, erasure
from vagalake.plans.candidate_months import store_candidate_months
from vagalake.plans.compaction import compact_days
from vagalake.plans.erasure import erase_from_lake
from vagalake.plans.lake_checks import check_month
from vagalake.plans.workspace import Workspace
from vagalake.settings import LoadSettings
from vagalake.sources import datasets, rewriting
from vagalake.sources.datasets import (
    DAY_SCHEMA,
    Dataset,
    filter_column,
    parse_filter_key,
)
from vagalake.sources.files import Folder
from vagalake.sources.lake import Lake

NOTES = Dataset("raw", "notes", "noted_on", "notes", f"text string, {DAY_SCHEMA}")
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def store(lake: Lake, dataset: Dataset, rows: list[dict]) -> None:
    """Write rows to the lake, defaulting to January 2024 and filling other unspecified columns with null."""
    full_rows = [
        tuple(({"year": 2024, "month": 1} | row).get(name) for name in dataset.columns)
        for row in rows
    ]
    lake.write(dataset, create_df(lake.spark, full_rows, dataset.schema))


@pytest.fixture
def scattered(spark, lake, tmp_path) -> list[tuple]:
    """Write three zero-padded day partitions of four two-row files with an undeclared column, and return the rows."""
    table = create_df(
        spark, [("", 1), (None, 1)], "text string, undeclared int"
    ).toArrow()
    for day in (1, 2, 3):
        (partition_dir := tmp_path / f"raw/notes/year=2024/month=01/day=0{day}").mkdir(
            parents=True
        )
        for file_index in range(4):
            pq.write_table(table, partition_dir / f"{file_index}.parquet")
    return collect_sorted_rows(lake.read_all_columns(NOTES))


def test_compaction_writes_target_file_count_and_preserves_rows(
    lake, scattered, tmp_path
):
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "raw/notes/year=2024/month=01/day=03"
    )
    assert list(
        compact_days(lake, NOTES, Days.between(FIRST, SECOND), rows_per_file=3).written
    ) == [FIRST, SECOND]
    mtimes = get_file_mtimes(tmp_path)
    assert Counter(path.parent.name for path in mtimes) == {
        "day=01": 3,
        "day=02": 3,
        "day=03": 4,
    }
    assert unaffected_mtimes.items() < mtimes.items()
    assert collect_sorted_rows(lake.read_all_columns(NOTES)) == scattered
    assert not compact_days(
        lake, NOTES, Days.between(FIRST, SECOND), rows_per_file=3
    ).written
    assert get_file_mtimes(tmp_path) == mtimes


def test_compaction_tasks_scale_with_row_count_regardless_of_shuffle_partitions(
    spark, lake, tmp_path, monkeypatch
):
    rows = [(f"note {i}", 2024, 1, 1 + i % 28) for i in range(112)]
    for _ in range(2):
        lake.write(NOTES, create_df(spark, rows, NOTES.schema), replace=False)
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 1, raising=False)
    report_df = compaction.compact_and_report(lake, NOTES, ALL_DAYS)
    task_ids = {
        re.search(r"-(\d{5})-", path.name)[1] for path in get_file_mtimes(tmp_path)
    }
    assert len(task_ids) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        collect_sorted_rows(report_df.drop("partition_date"))
        == [(2, 1, True, 8, 4)] * 28
    )


@pytest.mark.parametrize("days_lost", [(), ("day=01",)])
def test_compaction_recovers_from_interrupted_publish(
    lake, scattered, tmp_path, monkeypatch, days_lost
):
    def interrupt_publish(*_):
        for day in days_lost:
            shutil.rmtree(tmp_path / "raw/notes/year=2024/month=01" / day)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rewriting, "_publish", interrupt_publish)
        compact_days(lake, NOTES, ALL_DAYS)
    compact_days(lake, NOTES, ALL_DAYS)
    assert collect_sorted_rows(lake.read_all_columns(NOTES)) == scattered
    assert len(get_file_mtimes(tmp_path)) == 3


def test_erasure_deletes_rows_nulls_array_elements_and_skips_unaffected_partitions(
    spark, lake, tmp_path
):
    applies = [(7, 1), (7, 1), (None, 1), (8, 1), (7, 2), (8, 3)]
    store(
        lake,
        datasets.RAW_APPLIES,
        [{"usr_id": user_id, "day": day} for user_id, day in applies],
    )
    store(
        lake,
        datasets.RAW_STANDOUT,
        [{"user_id": user_id, "day": 1} for user_id in ("7", "07")],
    )
    search_results = {"usr_ids": ["7", "07", None, "7"], "cv_ids": ["a", "b", "c", "d"]}
    store(lake, datasets.RAW_CV_SEARCHES, [search_results | {"day": 1}, {"day": 1}])
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "raw/applies/year=2024/month=1/day=3"
    )

    erasure_ids_df = create_df(spark, [(7,), (7,), (None,), (99,)], "usr_id int")
    assert [
        row[1:] for row in collect_sorted_rows(erase_from_lake(lake, erasure_ids_df))
    ] == [
        ("applies", FIRST, 4, 2, 0, True),
        ("applies", SECOND, 1, 0, 0, True),
        ("applies", THIRD, 1, 1, 0, False),
        ("cv-organic-logged-searches", FIRST, 2, 2, 2, True),
        ("standout", FIRST, 2, 1, 0, True),
    ]
    assert collect_sorted_rows(
        lake.read(datasets.RAW_CV_SEARCHES)["usr_ids", "cv_ids"]
    ) == [
        ([None, "07", None, None], [None, "b", "c", None]),
        (None, None),
    ]
    assert lake.stored_days(datasets.RAW_APPLIES) == Days.of([FIRST, THIRD])

    mtimes = get_file_mtimes(tmp_path)
    assert unaffected_mtimes.items() < mtimes.items()
    assert not any(
        7 in pq.ParquetFile(path).read().to_pydict().get("usr_id", ())
        for path in mtimes
    )
    assert (
        erase_from_lake(lake, erasure_ids_df).filter("changed").isEmpty()
        and get_file_mtimes(tmp_path) == mtimes
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("is_long", [False, True])
def test_erasure_shuffles_only_when_id_list_exceeds_broadcast_limit(
    spark, lake, tmp_path, monkeypatch, is_long
):
    user_ids = [*range(20), 3, None]
    store(
        lake,
        datasets.RAW_APPLIES,
        [{"usr_id": user_id, "day": day} for user_id in user_ids for day in (1, 2)],
    )
    original_holding, plans = Folder.holding, []

    def capture_plan(folder, rows, partition_by):
        plans.append(get_executed_plan(rows))
        return original_holding(folder, rows, partition_by)

    monkeypatch.setattr(Folder, "holding", capture_plan)
    if is_long:
        monkeypatch.setattr(erasure, "BROADCAST_IDS", 1)
    erase_from_lake(lake, create_df(spark, [(3,), (7,)], "usr_id bigint"))

    assert ["Exchange hashpartitioning" in plan for plan in plans] == [is_long]
    rows_per_user = Counter(
        row.usr_id for row in lake.read(datasets.RAW_APPLIES).collect()
    )
    assert (
        rows_per_user == {user_id: 2 for user_id in user_ids if user_id not in (3, 7)}
        and len(get_file_mtimes(tmp_path)) == 2
    )


def test_new_filter_key_adds_column_without_rewriting_existing_partitions(
    spark, awkward_dir, lake, tmp_path
):
    filters = [
        '{"zone":"a","radius":1.50}',
        '{"zone":"b","Zone":"B","keywords":[1],"a b.c":{"d":null}}',
    ]
    store(
        lake,
        datasets.RAW_CV_SEARCHES,
        [
            {"filters": text, "keywords": "x", "day": day}
            for day, text in enumerate(filters, 1)
        ],
    )
    workspace = Workspace.open(
        spark, awkward_dir, str(tmp_path), LoadSettings(every_filter_key=True)
    )
    workspace.load(datasets.ENRICHED_CV_SEARCHES, Days.of([FIRST]))
    first_run_mtimes = get_file_mtimes(tmp_path)
    workspace.load(datasets.ENRICHED_CV_SEARCHES)

    keys = ["radius", "Zone", "keywords", "a b.c"]
    stored_df = lake.read_all_columns(datasets.ENRICHED_CV_SEARCHES)
    assert first_run_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert {parse_filter_key(name) for name in stored_df.columns} == {None, *keys}
    assert collect_sorted_rows(
        stored_df.select("zone", "keywords", *map(filter_column, keys))
    ) == [
        ("a", "x", "1.50", None, None, None),
        ("b", "x", None, "B", "[1]", '{"d":null}'),
    ]


def test_drift_at_threshold_passes_and_failed_check_does_not_stop_others(
    lake, tmp_path
):
    tiers = {1: ["a"] * 10, 2: ["a"] * 8 + ["b", None]}
    rows = [
        {"month": month, "day": 1, "subscription": tier}
        for month in tiers
        for tier in tiers[month]
    ]
    store(lake, datasets.ENRICHED_APPLIES, rows)
    columns = {
        datasets.ENRICHED_CONTACTS: ["origem"],
        datasets.ENRICHED_APPLIES: ["subscription", "no_such_column"],
    }
    output_path = str(tmp_path / "findings")
    strict_result = check_month(lake, Month(2024, 2), output_path, columns, 0.19)
    assert strict_result.failed == ("contacts.origem", "applies.subscription")
    result = check_month(lake, Month(2024, 2), output_path, columns)
    assert not result.passed and collect_sorted_rows(result.findings) == [
        ("applies", "no_such_column", 10, 10, 10, 10, 0, 0.0, True),
        ("applies", "subscription", 10, 10, 1, 0, 1, 0.2, True),
        ("contacts", "origem", 0, 0, 0, 0, 0, None, False),
    ]


def test_candidate_month_rebuild_overwrites_only_requested_month(
    spark, awkward_dir, lake, tmp_path
):
    workspace = Workspace.open(spark, awkward_dir, str(tmp_path))
    march = date(2024, 3, 1)
    late_rows = [
        {"usr_id": -1, "search_date": day, "month": 4, "day": 1}
        for day in (FIRST, march, march)
    ]
    store(lake, datasets.RAW_JOB_SEARCHES, late_rows)
    assert [
        row[:3] for row in collect_sorted_rows(store_candidate_months(workspace))
    ] == [(-1, FIRST, 1), (-1, march, 2)]

    january_mtimes = get_file_mtimes(
        tmp_path / "merged/candidate-months/year=2024/month=1"
    )
    store(lake, datasets.RAW_JOB_SEARCHES, late_rows[:1])
    assert store_candidate_months(workspace, [Month(2024, 3)]).isEmpty()
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "merged/candidate-months/year=2024/month=1")
        == january_mtimes
    )
    erase_from_lake(lake, create_df(spark, [(-1,)], "usr_id long"))
    assert lake.read(datasets.CANDIDATE_MONTHS).isEmpty()
