"""Tests for deployment settings and scratch directory locations."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_spec, collect_sorted_rows
from vagalake.plans.workspace import Workspace
from vagalake.session import new_scratch_path, get_shared_dir
from vagalake.settings import LoadSettings
from vagalake.sources import datasets


def test_custom_organisations_and_time_zone(spark, awkward_dir):
    settings = LoadSettings.from_json(
        '{"organisations": ["api"], "log": {"time_zone": "UTC"}}'
    )
    default = Workspace.open(spark, awkward_dir)
    custom = Workspace.open(spark, awkward_dir, settings=settings)
    assert collect_sorted_rows(
        custom.read(datasets.RAW_POSTINGS).select("organisation").distinct()
    ) == [("api",)]

    expected = default.read(datasets.RAW_CV_SEARCHES).selectExpr(
        "max(search_datetime) + INTERVAL 3 HOURS"
    )
    assert collect_sorted_rows(
        custom.read(datasets.RAW_CV_SEARCHES).selectExpr("max(search_datetime)")
    ) == collect_sorted_rows(expected)


def test_custom_log_service_names(spark, awkward_dir, tmp_path):
    logs = Workspace.open(spark, awkward_dir).table("request_logs")
    renamed = logs.withColumn(
        "engine", F.regexp_replace("engine", "^(job-search|recs-.*)$", "prod-$1")
    )
    renamed.write.parquet(str(tmp_path / "request_logs.parquet"))
    log_config = {
        "job_search": "prod-job-search",
        "delivery": "prod-recs-delivery",
        "recommenders": ["prod-recs-candidate", "prod-recs-hirer"],
    }
    workspace = Workspace.open(
        spark,
        str(tmp_path),
        settings=LoadSettings.from_json(json.dumps({"log": log_config})),
    )
    assert_matches_spec(
        workspace.read(datasets.RAW_JOB_SEARCHES), "extract_job_searches", awkward_dir
    )
    assert_matches_spec(
        workspace.read(datasets.RAW_SERVICE_HEALTH),
        "extract_service_health",
        awkward_dir,
    )


def test_rejects_unknown_setting():
    with pytest.raises(TypeError, match="timezone"):
        LoadSettings.from_json('{"log": {"timezone": "UTC"}}')


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "rows")
    second = new_scratch_path(spark, "rows")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster)
