"""Interrupted rewrites and concurrent writes must not lose or duplicate rows."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.frames import get_file_mtimes, create_df
from tests.stalling import stall
from vagalake.days import ALL_DAYS, Days
from vagalake.plans.compaction import compact_days
from vagalake.plans.erasure import erase_from_lake
from vagalake.sources import rewriting
from vagalake.sources.datasets import DAY_SCHEMA, Dataset
from vagalake.sources.files import Folder
from vagalake.sources.lake import Lake
from vagalake.sources.leases import LeaseLostError
from vagalake.sources.log_files import LANDED_LOG, land_log_files
from vagalake.sources.rewriting import (
    DayState,
    Manifest,
    RewriteConflictError,
    rewrite_days,
)

VISITS = Dataset(
    "raw", "visits", "visited_on", "visits", f"usr_id bigint, {DAY_SCHEMA}"
)
FIRST_DAY = "raw/visits/year=2024/month=1/day=1"
ERASED = 7


def write(lake: Lake, user_ids: list[int], day: int = 1, replace: bool = False) -> None:
    lake.write(
        VISITS,
        create_df(
            lake.spark, [(user, 2024, 1, day) for user in user_ids], VISITS.schema
        ),
        replace,
    )


def stored(lake: Lake) -> list[tuple[int, int]]:
    return collect_sorted_rows(lake.read(VISITS).select("day", "usr_id"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create a lake with two daily partitions of two files each."""
    lake = Lake(spark, str(tmp_path))
    for day, user_ids in ((1, [1, 1, ERASED]), (1, [2]), (2, [3, ERASED]), (2, [4])):
        write(lake, user_ids, day)
    return lake


def compact(lake: Lake) -> None:
    compact_days(lake, VISITS, ALL_DAYS)


def erase(lake: Lake) -> None:
    erase_from_lake(lake, create_df(lake.spark, [(ERASED,)], "usr_id bigint"), [VISITS])


@contextmanager
def stopped(monkeypatch, folder: Path, moment: str):
    """Interrupt the enclosed rewrite after staging, while it replaces the first partition, or after publishing."""
    original_move = Folder.move

    def interrupt_publish(*_):
        for file in sorted(get_file_mtimes(folder / FIRST_DAY))[
            : {"ready": 0, "one file gone": 1, "day gone": 9}[moment]
        ]:
            file.unlink()
        raise KeyboardInterrupt

    def interrupt_final_move(self, name, target, new_name):
        if new_name == rewriting.PUBLISHED:
            raise KeyboardInterrupt
        original_move(self, name, target, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        if moment == "published":
            patch.setattr(Folder, "move", interrupt_final_move)
        else:
            patch.setattr(rewriting, "_publish", interrupt_publish)
        yield


@pytest.mark.parametrize("job", [compact, erase])
@pytest.mark.parametrize(
    ("moment", "reloaded"),
    [
        ("ready", False),
        ("ready", True),
        ("one file gone", False),
        ("day gone", True),
        ("published", False),
    ],
)
def test_restart_preserves_rows_written_after_interruption(
    lake, tmp_path, monkeypatch, job, moment, reloaded
):
    with stopped(monkeypatch, tmp_path, moment):
        job(lake)
    write(lake, [5, ERASED], replace=reloaded)
    job(lake)

    rows = [(1, 5), (1, ERASED), (2, 3), (2, 4), (2, ERASED)] + [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, ERASED),
    ] * (not reloaded)
    assert stored(lake) == sorted(
        row for row in rows if job is compact or row[1] != ERASED
    )
    assert job is erase or len(get_file_mtimes(tmp_path)) == 2
    assert not (tmp_path / "raw/visits" / rewriting.STAGING_DIR).exists()


def test_repeated_interruptions_preserve_appended_rows(lake, tmp_path, monkeypatch):
    before = stored(lake)
    for user, moment in ((5, "day gone"), (6, "published")):
        with stopped(monkeypatch, tmp_path, moment):
            compact(lake)
        write(lake, [user])
    compact(lake)
    assert stored(lake) == sorted([*before, (1, 5), (1, 6)])


@pytest.fixture
def land(spark, tmp_path) -> Callable[[str, int], None]:
    def land_delivery(delivery: str, count: int) -> None:
        # The log records are synthetic.
        record = {
            "log_ts": "2024-01-01T10:00:00Z",
            "status": "200",
            "year": "2024",
            "month": "01",
            "day": "01",
        }
        (tmp_path / delivery).write_text(
            f"{json.dumps(record | {'uri': delivery})}\n" * count
        )
        land_log_files(
            spark, str(tmp_path / delivery), str(tmp_path / "landed"), delivery
        )

    return land_delivery


def test_restart_preserves_logs_landed_after_interrupted_compaction(
    spark, tmp_path, monkeypatch, land
):
    lake = Lake(spark, str(tmp_path / "landed"))
    land("a", 5)
    land("b", 1)
    with stopped(monkeypatch, tmp_path, "ready"):
        compact_days(lake, LANDED_LOG, ALL_DAYS)
    land("c", 3)
    compact_days(lake, LANDED_LOG, ALL_DAYS)
    assert collect_sorted_rows(lake.read(LANDED_LOG).groupBy("uri").count()) == [
        ("a", 5),
        ("b", 1),
        ("c", 3),
    ]
    assert list(map(len, lake.day_files(LANDED_LOG).values())) == [1]


@contextmanager
def racing(monkeypatch, step: str, rival: Callable[[], None]):
    """Start a concurrent job just before ``step`` of the enclosed rewrite, giving it time to finish unless blocked."""
    original, futures = getattr(rewriting, step), []

    def run_step_with_race(*args):
        if not futures:
            futures.append(pool.submit(rival))
            wait(futures, timeout=5)
        return original(*args)

    with ThreadPoolExecutor(1) as pool, monkeypatch.context() as patch:
        patch.setattr(rewriting, step, run_step_with_race)
        yield
        futures[0].result()


@pytest.mark.parametrize("reloaded", [False, True])
def test_publish_preserves_concurrent_writes_to_same_partition(
    lake, monkeypatch, reloaded
):
    before = stored(lake)
    with racing(
        monkeypatch, "_replace_days", lambda: write(lake, [5], replace=reloaded)
    ):
        compact(lake)
    assert stored(lake) == sorted(
        [(1, 5), *(row for row in before if row[0] == 2 or not reloaded)]
    )


def test_publish_preserves_concurrently_landed_logs(spark, tmp_path, monkeypatch, land):
    lake = Lake(spark, str(tmp_path / "landed"))
    land("a", 5)
    land("b", 1)
    with racing(monkeypatch, "_replace_days", lambda: land("c", 3)):
        compact_days(lake, LANDED_LOG, ALL_DAYS)
    assert collect_sorted_rows(lake.read(LANDED_LOG).groupBy("uri").count()) == [
        ("a", 5),
        ("b", 1),
        ("c", 3),
    ]


def test_erasure_waits_for_running_compaction(lake, tmp_path, monkeypatch):
    before = stored(lake)
    with racing(monkeypatch, "_publish", lambda: erase(lake)):
        compact(lake)
    assert stored(lake) == [row for row in before if row[1] != ERASED]
    assert not list((tmp_path / "raw/visits").glob("_[lr]*"))


@contextmanager
def stalled(monkeypatch, folder: Path, step: str, rival: Callable[[], None]):
    """Pause the enclosed rewrite just before ``step`` until its leases have expired and another job has run."""
    original = getattr(rewriting, step)

    def run_step_after_stall(*args):
        patch.setattr(rewriting, step, original)
        with stall(patch, folder / str(VISITS)):
            rival()
        return original(*args)

    with monkeypatch.context() as patch, pytest.raises(LeaseLostError):
        patch.setattr(rewriting, step, run_step_after_stall)
        yield


@pytest.mark.parametrize("job", [compact, erase])
def test_stalled_publish_preserves_concurrent_writes(lake, tmp_path, monkeypatch, job):
    before = stored(lake)
    with stalled(monkeypatch, tmp_path, "_replace_days", lambda: write(lake, [5])):
        job(lake)
    assert stored(lake) == sorted([*before, (1, 5)])
    job(lake)
    assert stored(lake) == sorted(
        row for row in [*before, (1, 5)] if job is compact or row[1] != ERASED
    )


def test_stalled_compaction_does_not_restore_erased_rows(lake, tmp_path, monkeypatch):
    before = stored(lake)
    with stalled(monkeypatch, tmp_path, "_publish", lambda: erase(lake)):
        compact(lake)
    assert stored(lake) == [row for row in before if row[1] != ERASED]


def make_conflicting_transform(lake: Lake, num_conflicts: int) -> Callable:
    """Return a transform that adds 100 to each user ID. Its first ``num_conflicts`` calls append a row to day 1."""
    remaining = list(range(num_conflicts))

    def transform(df):
        if remaining:
            write(lake, [50 + remaining.pop()])
        return df.withColumn("usr_id", df.usr_id + 100)

    return transform


def test_rewrite_retries_only_conflicting_partitions(lake):
    before = stored(lake)
    rewrite_days(lake, VISITS, ALL_DAYS, make_conflicting_transform(lake, 2))
    assert stored(lake) == sorted(
        (day, user + 100) for day, user in [*before, (1, 50), (1, 51)]
    )


def test_single_partition_compaction_includes_concurrent_append(
    lake, tmp_path, monkeypatch
):
    before = stored(lake)
    original_save = Manifest.save
    pending_appends = [[5]]

    def save_after_append(manifest: Manifest, staging: Folder) -> Manifest:
        if pending_appends:
            write(lake, pending_appends.pop())
        return original_save(manifest, staging)

    monkeypatch.setattr(Manifest, "save", save_after_append)
    compact_days(lake, VISITS, Days.of([date(2024, 1, 1)]))
    assert (
        stored(lake) == sorted([*before, (1, 5)])
        and len(get_file_mtimes(tmp_path / FIRST_DAY)) == 1
    )


def test_exhausted_retries_report_and_skip_conflicting_partition(lake, monkeypatch):
    monkeypatch.setattr(rewriting, "ATTEMPTS", 2)
    with pytest.raises(RewriteConflictError, match="2024-01-01;"):
        rewrite_days(lake, VISITS, ALL_DAYS, make_conflicting_transform(lake, 2))
    assert stored(lake) == [(1, user) for user in (1, 1, 2, ERASED, 50, 51)] + [
        (2, 103),
        (2, 104),
        (2, 107),
    ]


def test_recovery_preserves_rows_appended_to_emptied_partition(
    lake, tmp_path, monkeypatch
):
    with stopped(monkeypatch, tmp_path, "published"):
        rewrite_days(lake, VISITS, Days.of([date(2024, 1, 1)]), lambda df: df.limit(0))
    write(lake, [5])
    rewriting.recover_rewrite(lake, VISITS)
    assert stored(lake) == [(1, 5), (2, 3), (2, 4), (2, ERASED)]


@pytest.mark.parametrize(
    ("files", "state"),
    [
        (["part-whole-1", "part-2"], DayState.UNCHANGED),
        (["part-whole-1", "part-2", "part-3"], DayState.ADDED_TO),
        (["part-whole-3", "part-4"], DayState.RELOADED),
        (["part-2", "part-3"], DayState.HALF_REPLACED),
        (["own-1"], DayState.HALF_REPLACED),
        ([], DayState.HALF_REPLACED),
    ],
)
def test_manifest_infers_partition_state_from_files(files, state):
    manifest = Manifest("own", {"2024-01-01": ["part-whole-1", "part-2"]}, [])
    assert manifest.state(date(2024, 1, 1), files) is state
