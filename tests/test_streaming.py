"""Each streaming job must match its batch equivalent after out-of-order input, a restart and a micro-batch replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.frames import get_executed_plan, get_file_mtimes, create_df
from vagalake.sources.datasets import ENRICHED_APPLIES
from vagalake.sources.lake import Lake
from vagalake.sources.tables import Sources
from vagalake.sources.updatable import StateLayout, get_new_rows
from vagalake.streaming import applications, requests
from vagalake.streaming.feeds import read_feed

NUM_FILES = 3


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path):
    """Run a job on two files, simulate a crash between the second batch's write and commit, then restart it."""

    def write_input_file(table: str, file_index: int) -> None:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = random.Random(3).sample(range(rows.num_rows), rows.num_rows)
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[file_index::NUM_FILES]),
            tmp_path / table / f"{file_index}.parquet",
        )

    def run(start_job, *tables: str) -> str:
        job_dir = tmp_path / "job"
        for file_indices in ([0, 1], [2]):
            for table in tables:
                for file_index in file_indices:
                    write_input_file(table, file_index)
            _delete_checkpoint_commit(job_dir / "progress", batch=1)
            streams = [
                read_feed(spark, table, str(tmp_path / table), files_per_batch=1)
                for table in tables
            ]
            query = start_job(*streams, str(job_dir))
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return str(job_dir)

    return run


def _delete_checkpoint_commit(checkpoint_dir: Path, batch: int) -> None:
    for name in (f"{batch}", f".{batch}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_enriched_applications(spark, awkward_dir, run_with_a_crash, tmp_path):
    sources = Sources(spark, awkward_dir)
    lake = Lake(spark, str(tmp_path / "lake"))

    def start_job(applies, job_dir):
        return applications.start_applies_enrichment(
            applies, sources, lake, f"{job_dir}/progress"
        )

    run_with_a_crash(start_job, "applies_src")
    assert_matches_spec(lake.read(ENRICHED_APPLIES), "enrich_applies", awkward_dir)


def test_contact_matches(spark, awkward_dir, run_with_a_crash):
    job_dir = run_with_a_crash(
        applications.start_contact_matching, "applies_src", "contacts_src"
    )
    assert_matches_spec(
        applications.read_contact_matches(spark, job_dir),
        "contact_matches",
        awkward_dir,
    )


def test_job_searches(spark, awkward_dir, run_with_a_crash):
    job_dir = run_with_a_crash(requests.start_job_searches, "request_logs")
    assert_matches_spec(
        requests.read_committed_job_searches(spark, job_dir),
        "live_job_searches",
        awkward_dir,
    )


def test_service_health(spark, awkward_dir, run_with_a_crash):
    job_dir = run_with_a_crash(requests.start_service_health, "request_logs")
    assert_matches_spec(
        requests.get_service_health_table(spark, job_dir).read(),
        "hourly_health",
        awkward_dir,
    )


def test_recruiter_sessions(spark, awkward_dir, run_with_a_crash):
    job_dir = run_with_a_crash(requests.start_recruiter_sessions, "request_logs")
    assert_matches_spec(
        requests.get_recruiter_sessions_table(spark, job_dir).read(),
        "recruiter_sessions",
        awkward_dir,
    )


def test_late_search_rewrites_only_affected_partitions(spark, tmp_path):
    layout = StateLayout(days=1, buckets=4)
    noon = datetime(2024, 3, 4, 12)
    table = requests.get_recruiter_sessions_table(spark, str(tmp_path), layout)

    def merge_sessions(batch_id: str, sessions: list[tuple]) -> None:
        batch_df = create_df(spark, sessions, requests.SESSION_SCHEMA)
        table.update(
            batch_id, lambda: requests.merged_sessions(table, batch_df, layout)
        )

    # One session spans five days, so its partition is not the one for the late search's date.
    other_sessions = [(recruiter, noon, noon, 1, 0) for recruiter in range(1, 12)]
    merge_sessions(
        "first", [(0, noon, noon + timedelta(days=5), 500, 0), *other_sessions]
    )
    before = get_file_mtimes(tmp_path)
    merge_sessions(
        "late", [(0, noon + timedelta(days=1), noon + timedelta(days=1), 1, 1)]
    )
    assert collect_sorted_rows(table.read()) == [
        (0, noon, noon + timedelta(days=5), 501, 1),
        *other_sessions,
    ]
    assert (
        len(before) == 5
        and len(get_file_mtimes(tmp_path).items() - before.items()) == 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("most_blocks", "narrowed"), [(10, True), (0, False)])
def test_small_batch_prefilters_existing_rows_before_shuffle(
    spark, monkeypatch, most_blocks, narrowed
):
    monkeypatch.setattr("vagalake.operators.bloom.MAX_BLOCKS", most_blocks)
    new_rows = get_new_rows(spark.range(998, 1002), spark.range(1000))
    assert ("BroadcastHashJoin" in get_executed_plan(new_rows)) == narrowed
    assert collect_sorted_rows(new_rows) == [(1000,), (1001,)]
