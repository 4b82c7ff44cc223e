"""Tests for incremental loads: which day partitions are written, skipped and considered stored."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.frames import get_file_mtimes, create_df
from vagalake.days import Days, Month
from vagalake.plans.inventory import check_day_drift, get_stored_row_counts
from vagalake.plans.runs import refresh_month, repair_days
from vagalake.plans.workspace import Workspace, resolve_datasets
from vagalake.sources import datasets
from vagalake.sources.datasets import DAY_SCHEMA, Dataset
from vagalake.sources.lake import Lake

NOTES = Dataset(
    "raw", "notes", "noted_on", "notes", f"text string, noted_on date, {DAY_SCHEMA}"
)


def january_days(*day_numbers: int) -> Days:
    return Days.of(date(2024, 1, day) for day in day_numbers)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def notes(spark):
    """Return a factory for stub sources that produce one note per given day, ignoring the requested days."""

    def make_source(text: str, *day_numbers: int):
        return lambda _: create_df(
            spark,
            [(text, date(2024, 1, n), 2024, 1, n) for n in day_numbers],
            NOTES.schema,
        )

    return make_source


def test_only_missing_days_are_written(lake, notes, tmp_path):
    lake.load(NOTES, notes("old", 1, 2), january_days(1, 2))
    mtimes_before = get_file_mtimes(tmp_path)
    result = lake.load(NOTES, notes("new", 1, 2, 3, 5), january_days(1, 2, 3, 4))
    assert (result.skipped, result.written) == (january_days(1, 2), january_days(3))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(lake.read(NOTES).select("day", "text")) == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
    ]
    assert lake.missing_days(NOTES, january_days(1, 2, 3, 4)) == january_days(4)


def test_load_skips_build_when_no_days_are_missing(lake, notes):
    lake.load(NOTES, notes("old", 1), january_days(1))
    assert not lake.load(
        NOTES, lambda _: pytest.fail("nothing is missing"), january_days(1)
    ).written


def test_overwrite_replaces_only_requested_partitions_with_source_rows(lake, notes):
    lake.load(NOTES, notes("old", 1, 2, 2, 3))
    result = lake.load(NOTES, notes("new", 1, 2), january_days(2, 3), overwrite=True)
    assert result.written == january_days(2)
    assert collect_sorted_rows(lake.read(NOTES).select("day", "text")) == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]


def test_failed_load_leaves_data_unchanged(lake, notes):
    lake.load(NOTES, notes("old", 1))

    def failing_source(days):
        text = F.when(
            F.col("day") == 3, F.raise_error("the source went away")
        ).otherwise(F.col("text"))
        return (
            notes("new", 1, 2, 3)(days).repartition(3, "day").withColumn("text", text)
        )

    with pytest.raises((PySparkException, Py4JJavaError), match="the source went away"):
        lake.load(NOTES, failing_source, overwrite=True)
    assert collect_sorted_rows(lake.read(NOTES).select("day", "text")) == [(1, "old")]


def test_stored_days_ignores_temporary_files_and_empty_partitions(
    lake, notes, tmp_path
):
    lake.load(NOTES, notes("old", 1))
    month_dir = tmp_path / "raw/notes/year=2024/month=1"
    (month_dir / "day=2").mkdir()
    for ignored_file in (
        "day=3/_temporary/0/part-0.parquet",
        "day=4/part-0.parquet.tmp",
        "day=5/_SUCCESS",
    ):
        (month_dir / ignored_file).parent.mkdir(parents=True)
        (month_dir / ignored_file).write_text("made up for the test")
    notes("none")(None).select("text").write.parquet(str(month_dir / "day=6"))
    assert lake.stored_days(NOTES) == january_days(1)


def test_stored_days_reads_one_footer_per_partition_unless_file_is_empty(
    lake, notes, tmp_path
):
    lake.load(NOTES, notes("old", 1, 2))
    month_dir = tmp_path / "raw/notes/year=2024/month=1"
    (month_dir / "day=1/unopened.parquet").write_text("corrupt, made up for the test")
    notes("none")(None).select("text").write.parquet(str(tmp_path / "blank"))
    next((tmp_path / "blank").glob("*.parquet")).rename(
        month_dir / "day=2/blank.parquet"
    )
    assert lake.stored_days(NOTES) == january_days(1, 2)


def test_row_counts_are_read_from_parquet_footers(lake, notes, tmp_path):
    lake.load(NOTES, notes("old", 1, 2, 2, 3))
    assert lake.row_counts(NOTES, january_days(1, 2)) == {
        date(2024, 1, 1): 1,
        date(2024, 1, 2): 2,
    }


def test_read_prunes_unrequested_partitions(lake, notes, tmp_path):
    lake.load(NOTES, notes("old", 1, 2))
    (tmp_path / "raw/notes/year=2024/month=1/day=2/broken.parquet").write_text(
        "corrupt, made up for the test"
    )
    assert collect_sorted_rows(lake.read(NOTES, january_days(1, 9)).select("text")) == [
        ("old",)
    ]


def test_read_applies_declared_schema(spark, lake, tmp_path):
    assert lake.read(NOTES).columns == NOTES.columns and lake.read(NOTES).isEmpty()
    month_dir = tmp_path / "raw/notes/year=2024/month=01"
    create_df(spark, [(7,)], "undeclared int").write.parquet(str(month_dir / "day=01"))
    create_df(spark, [("kept",)], "text string").write.parquet(
        str(month_dir / "day=02")
    )
    assert collect_sorted_rows(lake.read(NOTES)) == [
        ("kept", None, 2024, 1, 2),
        (None, None, 2024, 1, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_partition_is_written_by_multiple_tasks(spark, lake, tmp_path):
    columns = [
        "md5(string(id)) AS text",
        "date(null) AS noted_on",
        "2024 AS year",
        "1 AS month",
        "1 AS day",
    ]
    lake.write(NOTES, spark.range(5000, numPartitions=4).selectExpr(*columns))
    assert len(get_file_mtimes(tmp_path)) == 4


def test_write_leaves_session_config_unchanged(spark, lake, notes):
    conf_before = spark.conf.getAll
    lake.load(NOTES, notes("old", 1))
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("dataset", "statement"),
    [
        (datasets.ENRICHED_JOB_SEARCHES, "enrich_job_searches"),
        (datasets.CONTACTS_APPLIES, "merge_contacts_applies"),
        (datasets.APPLIES_SEARCHES, "merge_applies_searches"),
    ],
    ids=str,
)
def test_incremental_loads_match_full_load(
    spark, awkward_dir, lake, dataset, statement
):
    workspace = Workspace.open(spark, awkward_dir)
    lake.load(
        dataset,
        lambda days: workspace.build(dataset, days),
        Days.between(date(2023, 10, 1), date(2024, 3, 3)),
    )
    lake.load(dataset, lambda days: workspace.build(dataset, days))
    assert_matches_spec(lake.read(dataset), statement, awkward_dir)


def test_refresh_resumes_interrupted_run_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace.open(spark, awkward_dir, str(tmp_path))
    month = Month(2024, 3)
    workspace.load(datasets.RAW_APPLIES, month.window(2))
    mtimes_before = get_file_mtimes(tmp_path)

    results = refresh_month(workspace, month)
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    counts_df = get_stored_row_counts(
        workspace.lake, [result.dataset for result in results]
    )
    assert_matches_spec(counts_df, "run_monthly_refresh", awkward_dir)

    assert all(
        result.skipped and not result.written
        for result in refresh_month(workspace, month)
    )
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_partitions_with_late_arriving_rows_are_stale(spark, awkward_dir, tmp_path):
    workspace = Workspace.open(spark, awkward_dir, str(tmp_path))
    leap_day = date(2024, 2, 29)
    arrived_late = (F.col("apply_date") == leap_day) & (F.col("apply_id") % 2 == 0)
    workspace.lake.write(
        datasets.RAW_APPLIES,
        workspace.build(datasets.RAW_APPLIES).filter(~arrived_late),
    )
    assert list(
        Days.seen_in(
            check_day_drift(workspace, datasets.RAW_APPLIES).filter("stale"),
            "partition_date",
        )
    ) == [leap_day]


def test_repair_overwrites_only_partitions_with_changed_values(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace.open(spark, awkward_dir, str(tmp_path))
    leap_day = date(2024, 2, 29)
    days = Month(2024, 3).window(months_back=1)
    searches = datasets.RAW_CV_SEARCHES
    stale_origin_id = F.when(F.col("apply_date") != leap_day, F.col("origin_id"))
    workspace.lake.write(
        datasets.RAW_APPLIES,
        workspace.build(datasets.RAW_APPLIES).withColumn("origin_id", stale_origin_id),
    )
    workspace.lake.write(
        searches, workspace.build(searches).withColumn("aux_id", F.col("aux_id") + 1)
    )
    workspace.load(datasets.ENRICHED_APPLIES)
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.parent.name != "day=29"
    }

    results = repair_days(workspace, ["applies", searches.name], days)
    assert {str(result.dataset): list(result.written) for result in results} == {
        "raw/applies": [leap_day],
        "enriched/applies": [leap_day],
        str(searches): [],
    }
    assert unaffected_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert_matches_spec(
        workspace.read(datasets.ENRICHED_APPLIES), "enrich_applies", awkward_dir
    )


def test_failed_load_blocks_only_downstream_datasets(spark, awkward_dir, tmp_path):
    shutil.copytree(
        awkward_dir, tmp_path / "sources", ignore=shutil.ignore_patterns("applies_src*")
    )
    days = Month(2024, 3).window()
    lake_dir = str(tmp_path / "lake")
    Workspace.open(spark, awkward_dir, lake_dir).load(datasets.RAW_APPLIES, days)
    workspace = Workspace.open(spark, str(tmp_path / "sources"), lake_dir)
    with pytest.raises(PySparkException, match="applies_src"):
        workspace.load_layers(
            dict.fromkeys(resolve_datasets(["applies", "apply-attempts"]), days),
            overwrite=True,
        )
    assert workspace.lake.stored_days(datasets.ENRICHED_ATTEMPTS)
    assert not workspace.lake.stored_days(datasets.ENRICHED_APPLIES)


def test_resolves_datasets_by_name():
    assert resolve_datasets(["applies", "raw/applies"]) == [
        datasets.RAW_APPLIES,
        datasets.ENRICHED_APPLIES,
    ]
    with pytest.raises(ValueError, match="Unknown dataset 'aplies'"):
        resolve_datasets(["aplies"])
