from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.awkward_tables import write_edge_case_tables
from tests.frames import create_arrow_table
from vagalake.session import build_session
from vagalake.sources.tables import SCHEMAS

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    # With thousands of tiny jobs, fast JIT compilation and code caching matter more than optimized code.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "8",
    # Even tiny tables produce hundreds of daily partition files, which are slow to write from a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.ui.showConsoleProgress": "false",
    # DST skips midnight on 2023-10-01 in this zone, exposing any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Asuncion",
    # Fail on codegen compilation errors instead of silently falling back to slower execution.
    "spark.sql.codegen.fallback": "false",
    # Skip checksum files, halving the file count of a local data lake.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        TEST_SETTINGS
        | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the source tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(source_dir)
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), source_dir / f"{name}.parquet")
    return str(source_dir)


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: disable auto-broadcast and partition coalescing, and set a 1 kB skew threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
