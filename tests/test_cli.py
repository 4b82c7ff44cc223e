"""Tests for the CLI commands, invoked as a scheduler would run them."""

from __future__ import annotations

import shutil

import pytest

from tests.comparing import assert_matches_spec, collect_sorted_rows
from vagalake.cli import main
from vagalake.streaming.requests import get_service_health_table


@pytest.fixture
def run(spark, awkward_dir, capsys):
    def run_command(command_line: str) -> str:
        main([*command_line.split(), "--sources", awkward_dir])
        return capsys.readouterr().out

    return run_command


def test_reload_and_status(run, tmp_path):
    options = f"--lake {tmp_path} --from 2024-03-02 --to 2024-03-06 --datasets applies"
    assert "enriched/applies lacks: 2024-03-02..2024-03-06" in run(f"status {options}")
    assert "enriched/applies: 2 days written, 0 skipped" in run(f"reload {options}")
    assert "raw/applies: 0 days written, 2 skipped" in run(
        f"reload {options} --no-overwrite"
    )
    status = run(f"status {options} --stale")
    assert "raw/applies lacks: 2024-03-02, 2024-03-05..2024-03-06" in status
    assert "raw/applies is stale on: none" in status
    repair_output = run(
        f"repair --lake {tmp_path} --from 2024-03-02 --to 2024-03-06"
    ).splitlines()
    assert repair_output == [
        "raw/applies: 0 days written, 2 skipped",
        "enriched/applies: 0 days written, 2 skipped",
    ]


def test_failed_check_writes_results_then_exits_with_error(run, tmp_path):
    options = f"--lake {tmp_path}/lake --year 2024 --month 3 --output {tmp_path}/checks"
    with pytest.raises(SystemExit, match="Failed: applies.subscription$"):
        run(f"check {options} --columns applies.subscription")
    assert (tmp_path / "checks/report_month=2024-03/_SUCCESS").exists()
    assert (
        run(f"candidates --lake {tmp_path}/lake --months 2024-03") == "0 rows stored\n"
    )


def test_report_fails_without_output_if_lake_was_never_loaded(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="Refresh the lake first"):
        run(
            f"report --lake {tmp_path}/mistyped --year 2024 --month 3 --output {tmp_path}/report"
        )
    assert not (tmp_path / "report").exists()


def test_query_respects_month_option(spark, run, tmp_path):
    run(f"query report_active_jobs --month 2023-01 --output {tmp_path}/result")
    months_df = (
        spark.read.parquet(f"{tmp_path}/result").select("year", "month").distinct()
    )
    assert collect_sorted_rows(months_df) == [(2022, 9), (2022, 10), (2023, 1)]


def test_query_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="plan_tier takes no month"):
        run("query plan_tier --month 2024-01")


def test_stream_stops_after_processing_available_data(
    spark, awkward_dir, run, tmp_path
):
    (tmp_path / "request_logs").mkdir()
    shutil.copy(f"{awkward_dir}/request_logs.parquet", tmp_path / "request_logs")
    run(f"stream service-health --feeds {tmp_path} --lake {tmp_path}/lake")
    health_df = get_service_health_table(
        spark, f"{tmp_path}/lake/live/service-health"
    ).read()
    assert_matches_spec(health_df, "hourly_health", awkward_dir)
