"""Tests for JDBC reads (using Derby embedded in the Spark JVM) and log file ingestion."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_spec, collect_sorted_rows
from vagalake.days import ALL_DAYS, Days, Month
from vagalake.functions.values import nan_to_null
from vagalake.plans.compaction import compact_days
from vagalake.plans.workspace import Workspace
from vagalake.settings import LoadSettings
from vagalake.sources import datasets
from vagalake.sources.files import Folder
from vagalake.sources.jdbc import Warehouse
from vagalake.sources.lake import Lake
from vagalake.sources.log_files import LANDED_LOG, land_log_files
from vagalake.sources.tables import Sources

SAMPLE_DAYS = Month(2023, 10).window() | Days.of([date(2024, 3, 3)])


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    url, tables = "jdbc:derby:memory:tests", {}
    for name in ("applies_src", "contacts_src", "subscription_history", "dim_date"):
        df = Sources(spark, awkward_dir).table(name)
        df = (
            df.withColumn("score", nan_to_null(F.col("score")))
            if "score" in df.columns
            else df
        )
        tables[name] = f"dw_{name}"
        df.write.jdbc(f"{url};create=true", tables[name])
    return Warehouse(url, tables=tables, max_queries=3)


@pytest.mark.parametrize(
    "days",
    [SAMPLE_DAYS, ALL_DAYS - SAMPLE_DAYS, Days()],
    ids=["some", "the rest", "none"],
)
def test_jdbc_read_returns_exactly_the_requested_days(
    spark, awkward_dir, warehouse, days
):
    jdbc_df = Sources(spark, awkward_dir, warehouse).timed(
        "applies_src", "apply_datetime", days
    )
    expected_df = Sources(spark, awkward_dir).timed(
        "applies_src", "apply_datetime", days
    )
    assert collect_sorted_rows(jdbc_df) == collect_sorted_rows(
        expected_df.withColumn("score", nan_to_null(F.col("score")))
    )
    assert jdbc_df.rdd.getNumPartitions() <= warehouse.max_queries


def test_dataset_built_from_jdbc_matches_spec(spark, awkward_dir, warehouse):
    workspace = Workspace.open(
        spark, awkward_dir, settings=LoadSettings(warehouse=warehouse)
    )
    sample_df, remaining_df = (
        workspace.build(datasets.ENRICHED_CONTACTS, days)
        for days in (SAMPLE_DAYS, ALL_DAYS - SAMPLE_DAYS)
    )
    assert_matches_spec(sample_df.union(remaining_df), "enrich_contacts", awkward_dir)


def test_warehouse_repr_hides_credentials():
    # The password is a dummy test value.
    assert "opensesame" not in repr(
        Warehouse("jdbc:x://db?password=opensesame", {"password": "opensesame"})
    )


def test_log_records_are_ingested_or_quarantined(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    valid_record = {
        "log_ts": "2024-03-04T10:00:00Z",
        "status": "200",
        "uri": "",
        "year": "2024",
        "month": "03",
        "day": "04",
    }
    invalid_fields = [
        {"day": "4", "status": "-"},
        {"log_ts": "-", "status": "-"},
        {"status": "600"},
        {"request_body": ""},
    ]
    lines = [
        json.dumps(valid_record | overrides) for overrides in [{}, {}, *invalid_fields]
    ] + ['{"log_ts": "2024-']
    (tmp_path / "log.jsonl").write_text("\n".join(lines))

    for _ in range(2):
        counts_df = land_log_files(
            spark, str(tmp_path / "log.jsonl"), str(tmp_path), "march"
        )
    expected_error_counts = dict.fromkeys(
        ["bad_day", "bad_timestamp", "bad_status", "bad_json", "bad_line"], 1
    )
    assert dict(
        counts_df.select("verdict", "row_count").collect()
    ) == expected_error_counts | {"ok": 2}

    ingested_df = Sources(spark, str(tmp_path)).logs(Days.of([date(2024, 3, 4)]))
    assert (
        collect_sorted_rows(ingested_df.select("uri", "engine", "month"))
        == [("", None, "03")] * 2
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(
        quarantine_df.filter("verdict = 'bad_day'").select("day", "status")
    ) == [("4", "-")]
    assert collect_sorted_rows(quarantine_df.select("unreadable_line").dropna()) == [
        (lines[-1],)
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Ingest a delivery of synthetic records for one day and return the log's record count per delivery."""

    def ingest_delivery(name: str, num_records: int) -> dict[str, int]:
        record = {
            "log_ts": "2024-03-04T10:00:00Z",
            "status": "200",
            "uri": name,
            "year": "2024",
            "month": "03",
            "day": "04",
        }
        (tmp_path / "log.jsonl").write_text(
            "\n".join([json.dumps(record)] * num_records)
        )
        assert (
            land_log_files(spark, str(tmp_path / "log.jsonl"), str(tmp_path), name)
            .first()
            .row_count
            == num_records
        )
        return dict(
            Sources(spark, str(tmp_path)).logs().groupBy("uri").count().collect()
        )

    return ingest_delivery


def test_same_day_deliveries_are_appended_idempotently(spark, deliver, tmp_path):
    deliver("a", 5)
    assert deliver("b", 1) == deliver("a", 5) == {"a": 5, "b": 1}
    assert compact_days(Lake(spark, str(tmp_path)), LANDED_LOG, ALL_DAYS).written
    assert deliver("b", 1) == {"a": 5, "b": 1}


def test_rejects_reused_delivery_name_with_different_records(deliver):
    deliver("a", 5)
    with pytest.raises(ValueError, match="was landed with other records"):
        deliver("a", 4)


@pytest.mark.parametrize("stopped_at", ["draft", "year="])
def test_interrupted_delivery_completes_on_retry(deliver, monkeypatch, stopped_at):
    original_move = Folder.move

    def move_or_interrupt(folder, name, *target):
        if name.startswith(stopped_at):
            raise KeyboardInterrupt
        original_move(folder, name, *target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        deliver("a", 5)
    assert deliver("a", 5) == {"a": 5}
