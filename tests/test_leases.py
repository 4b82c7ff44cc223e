"""Tests for leases: jobs block each other only when their access modes conflict."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.frames import create_df
from tests.stalling import stall
from vagalake.sources import leases
from vagalake.sources.datasets import DAY_SCHEMA, Dataset
from vagalake.sources.files import Folder
from vagalake.sources.lake import Lake
from vagalake.sources.leases import AccessMode, LeaseLostError, lease

CONFLICTS = [{"write", "publish"}, {"append", "publish"}, {"append"}, {"rewrite"}]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def pool():
    with ThreadPoolExecutor(4) as executor:
        yield executor


def visit(folder: Folder, access: AccessMode) -> float:
    with lease(folder, access):
        return time.monotonic()


@pytest.mark.parametrize(("held", "asked"), list(product(AccessMode, repeat=2)))
def test_only_conflicting_access_modes_block(folder, tmp_path, pool, held, asked):
    has_conflict = {held, asked} in CONFLICTS
    with lease(folder, held):
        contender = pool.submit(visit, folder, asked)
        wait([contender], timeout=0.4 if has_conflict else 30)
        assert contender.done() != has_conflict
    contender.result(timeout=30)
    assert not list(tmp_path.iterdir())


def test_waiting_publisher_has_priority_over_later_writers(folder, tmp_path, pool):
    with lease(folder, AccessMode.WRITE):
        publisher = pool.submit(visit, folder, AccessMode.PUBLISH)
        while not (list(tmp_path.glob("_lease-publish-*")) or publisher.done()):
            time.sleep(0.01)
        writer = pool.submit(visit, folder, AccessMode.WRITE)
        wait([writer], timeout=0.4)
    assert publisher.result(timeout=30) < writer.result(timeout=30)


def test_orphaned_lease_expires_and_its_file_is_not_deleted(folder, tmp_path, pool):
    orphaned_lease = tmp_path / "_lease-publish-killed"
    orphaned_lease.touch()
    writer = pool.submit(visit, folder, AccessMode.WRITE)
    was_blocked = not wait([writer], timeout=0.4).done
    os.utime(orphaned_lease, (0, time.time() - leases.TERM_SECONDS - 2))
    writer.result(timeout=30)
    assert was_blocked and list(tmp_path.iterdir()) == [orphaned_lease]


def test_running_job_renews_lease_beyond_ttl(folder, pool, monkeypatch):
    monkeypatch.setattr(leases, "TERM_SECONDS", 2)
    monkeypatch.setattr(leases, "LONGEST_PAUSE_SECONDS", 0.2)
    with lease(folder, AccessMode.REWRITE):
        contender = pool.submit(visit, folder, AccessMode.REWRITE)
        assert not wait([contender], timeout=3).done
    contender.result(timeout=30)


def test_lease_is_released_on_failure(folder, tmp_path):
    with pytest.raises(KeyboardInterrupt), lease(folder, AccessMode.PUBLISH):
        raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_job_stalled_past_ttl_raises_lease_lost_error(folder, tmp_path, monkeypatch):
    with pytest.raises(LeaseLostError, match="publish"), lease(
        folder, AccessMode.PUBLISH
    ) as held_lease:
        held_lease.confirm()
        with stall(monkeypatch, tmp_path):
            visit(folder, AccessMode.WRITE)
        with pytest.raises(LeaseLostError):
            held_lease.confirm()
    assert not list(tmp_path.iterdir())


def test_lost_lease_cancels_only_spark_jobs_in_its_context(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(leases, "TERM_SECONDS", 1)
    start_time = time.monotonic()
    with pytest.raises(LeaseLostError) as exc_info, lease(folder, AccessMode.WRITE):
        with stall(monkeypatch, tmp_path):
            pass
        sleep_expr = F.java_method(
            F.lit("java.lang.Thread"), F.lit("sleep"), F.col("id") * 0 + 10
        )
        spark.range(6000, numPartitions=1).select(sleep_expr).write.format("noop").mode(
            "overwrite"
        ).save()
    assert (
        "cancelled" in str(exc_info.value.__context__)
        and time.monotonic() - start_time < 30
    )
    assert not spark.sparkContext.getJobTags() and spark.range(3).count() == 3


@pytest.mark.parametrize(("outage_seconds", "lost"), [(0.7, False), (3.5, True)])
def test_lease_is_lost_only_after_sustained_renewal_failures(
    folder, tmp_path, monkeypatch, outage_seconds, lost
):
    monkeypatch.setattr(leases, "TERM_SECONDS", 3)
    with pytest.raises(LeaseLostError) if lost else nullcontext(), lease(
        folder, AccessMode.WRITE
    ) as held_lease:
        # Replace the lease file with a directory of the same name so that renewal writes fail.
        (lease_path := tmp_path / held_lease.name).unlink()
        lease_path.mkdir()
        time.sleep(outage_seconds)
        lease_path.rmdir()


def test_concurrent_appends_preserve_all_rows(spark, tmp_path, pool):
    lake = Lake(spark, str(tmp_path))
    visits = Dataset(
        "raw", "visits", "visited_on", "visits", f"usr_id bigint, {DAY_SCHEMA}"
    )
    batches = [[(user_id, 2024, 1, day) for day in range(1, 9)] for user_id in range(4)]
    list(
        pool.map(
            lambda rows: lake.write(
                visits, create_df(spark, rows, visits.schema), replace=False
            ),
            batches,
        )
    )
    assert collect_sorted_rows(lake.read(visits)) == [
        row for rows in batches for row in rows
    ]
