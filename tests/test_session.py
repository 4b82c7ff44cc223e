"""Tests for shuffle file cleanup on executor disks."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from vagalake.session import SHUFFLE_CLEANUP, freeing_shuffles, write_scratch


def list_shuffle_files() -> set[Path]:
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))


def test_shuffle_files_are_removed_only_when_cleanup_is_enabled(spark):
    def build_shuffled_df():
        return (
            spark.range(1000)
            .groupBy((F.col("id") % 10).alias("digit"))
            .count()
            .repartition("count")
        )

    before = list_shuffle_files()
    with freeing_shuffles(spark):
        saved_df = write_scratch(build_shuffled_df(), "digits")
    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files() - before
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not remaining_files and spark.conf.get(SHUFFLE_CLEANUP) == "false"
    assert (
        sorted(saved_df.collect()) == sorted((df := build_shuffled_df()).collect())
        and list_shuffle_files() - before
    )
    assert df.count() == 10
