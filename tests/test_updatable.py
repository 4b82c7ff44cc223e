"""Tests for incremental table updates: replays, out-of-order batches and crash recovery."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.frames import create_arrow_table, get_file_mtimes, create_df
from vagalake.plans.current_applies import (
    get_current_applies_table,
    merge_batch,
    upsert_applies,
)
from vagalake.sources import updatable
from vagalake.sources.files import Folder
from vagalake.sources.tables import SCHEMAS
from vagalake.sources.updatable import UpdatableTable

COUNTS_SCHEMA = "key int, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return UpdatableTable(spark, str(tmp_path), COUNTS_SCHEMA, F.col("key") % 2)


def add(table: UpdatableTable, batch: str, *keys: int) -> bool:
    """Increment each key's count. Unlike an upsert, this is not idempotent, so it exposes a batch applied twice."""
    df = create_df(table.spark, [(key, 1) for key in keys], COUNTS_SCHEMA)
    parts = table.parts_of(df)
    return table.update(
        batch,
        lambda: (
            parts,
            table.read(parts).union(df).groupBy("key").agg(F.sum("n").alias("n")),
        ),
    )


def test_batch_is_applied_once_and_only_to_affected_partitions(table, tmp_path):
    assert add(table, "first", 1, 2)
    even_partition_mtimes = get_file_mtimes(tmp_path / "rows/part=0")
    assert add(table, "second", 1, 3)
    assert not add(table, "first", 1, 2)
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 1), (3, 1)]
    assert get_file_mtimes(tmp_path / "rows/part=0") == even_partition_mtimes


@pytest.mark.parametrize("renames", range(4))
def test_recovers_from_interruption_after_any_rename(table, monkeypatch, renames):
    original_move = Folder.move
    allowed_renames = iter(range(renames))

    def move_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    add(table, "first", 1, 2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        add(table, "second", 1, 2)
    add(table, "third", 2)
    add(table, "second", 1, 2)
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3)]


def test_changed_rows_are_written_once(table, monkeypatch):
    add(table, "first", 1, 2)
    monkeypatch.setattr(
        updatable,
        "write_partitions",
        write_spy := Mock(wraps=updatable.write_partitions),
    )
    add(table, "second", 1, 2)
    assert write_spy.call_count == 1


def test_overwriting_partition_with_fewer_files_leaves_no_stale_rows(spark, table):
    initial_df = create_df(
        spark, [(2 * key, 1) for key in range(9)], COUNTS_SCHEMA
    ).repartition(3)
    table.update("spread", lambda: ([0], initial_df), clustered=True)
    table.update("shrunk", lambda: ([0], table.read().filter("key = 4")))
    assert collect_sorted_rows(table.read()) == [(4, 1)]


def test_partition_is_cleared_when_all_rows_change_partition(table):
    add(table, "first", 1)
    table.update("move", lambda: ([0, 1], table.read().withColumn("key", F.lit(2))))
    assert collect_sorted_rows(table.read()) == [(2, 1)]


def test_adding_missing_rows_treats_nulls_as_equal(spark, table):
    for rows in ([(1, None), (1, None)], [(1, None), (1, 5)]):
        table.add_missing(create_df(spark, rows, COUNTS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 5), (1, None)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_keeps_latest_application_regardless_of_batch_order(
    spark, tmp_path, order
):
    january = datetime(2024, 1, 5)
    march = datetime(2024, 3, 5)
    batches = [
        [(1, january, 7, 8, 1, 1, 1, 0.5, january)],
        [(1, march, 7, 8, 1, 1, None, float("nan"), march)],
    ]
    current = get_current_applies_table(spark, str(tmp_path))
    for index in order:
        merge_batch(
            current,
            f"batch-{index}",
            create_df(spark, batches[index], SCHEMAS["applies_src"]),
        )
    assert collect_sorted_rows(current.read()) == [
        (1, march, 7, 8, 1, 1, None, None, march, march.date())
    ]


def test_upsert_with_unchanged_row_count_rewrites_only_affected_partition(
    spark, tmp_path
):
    october = datetime(2023, 10, 5)
    january = datetime(2024, 1, 5)

    def upsert(score: float, loaded_at: datetime) -> dict[int, float]:
        rows = [
            (apply_id, october, 7, 8, 1, 1, 1, 0.5, october) for apply_id in range(99)
        ]
        table = create_arrow_table(
            [*rows, (99, january, 7, 8, 1, 1, 1, score, loaded_at)],
            SCHEMAS["applies_src"],
        )
        pq.write_table(table, tmp_path / "applies_src.parquet")
        return dict(
            upsert_applies(spark, str(tmp_path), str(tmp_path / "current"))[
                "apply_id", "score"
            ].collect()
        )

    assert upsert(0.1, january)[99] == 0.1
    before = get_file_mtimes(tmp_path / "current")
    assert upsert(0.9, datetime(2024, 2, 1)) == dict.fromkeys(range(99), 0.5) | {
        99: 0.9
    }
    assert (
        len(before) > 10
        and len(get_file_mtimes(tmp_path / "current").items() - before.items()) == 1
    )
