"""Tests for the array helpers shared by several operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.frames import session_setting
from vagalake.llm.buckets import map_buckets
from vagalake.llm.words import Words, hash_words
from vagalake.llm.workers import sum_over_batches


@given(st.lists(st.none() | st.text("abÄß1 .’«\n\u00a0日"), min_size=1, max_size=6))
def test_tokenization_matches_regex_and_hashes_are_consistent(texts):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    all_tokens = sum(expected, [])
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.hashes.tolist() == hash_words(all_tokens).tolist()
    assert len(set(words.hashes.tolist())) == len(set(all_tokens))


def test_sums_arrays_across_partitions(spark):
    total = sum_over_batches(
        spark.range(100, numPartitions=3),
        lambda batch: len(batch) * np.arange(70).reshape(7, 10),
        (7, 10),
    )
    assert (total == 100 * np.arange(70).reshape(7, 10)).all()


def test_buckets_are_not_split_across_batches(spark):
    def count_rows_per_bucket(batch):
        yield pa.record_batch(
            [np.unique(batch["bucket"], return_counts=True)[1]], ["size"]
        )

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result = map_buckets(
            spark.range(200).selectExpr("id % 20 AS bucket"),
            count_rows_per_bucket,
            "size long",
        ).collect()
    assert [row.size for row in result] == [10] * 20
