"""Tests for the Bloom filter on batch keys, which keeps merge cost proportional to batch size."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows, get_expected_rows
from tests.frames import get_executed_plan, create_df
from vagalake.days import Days
from vagalake.operators import bloom
from vagalake.operators.bloom import KeyFilter
from vagalake.plans.workspace import Workspace
from vagalake.sources.datasets import (
    CONTACTS_APPLIES,
    ENRICHED_APPLIES,
    ENRICHED_CONTACTS,
)


@pytest.mark.parametrize(
    ("most_blocks", "most_passing"), [(bloom.MAX_BLOCKS, 0.003), (100, 0.25), (10, 1)]
)
def test_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, monkeypatch, most_blocks, most_passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", most_blocks)
    df = spark.range(200_000).selectExpr("id", "string(id % 7) AS kind")
    key_filter = KeyFilter.of(df.filter("id % 20 = 0"), ["id", "kind"])
    passing_df = key_filter.passing(df)
    rejected_df = key_filter.rejected(df)
    assert (
        passing_df.filter("id % 20 = 0").count() == 10_000
        and passing_df.count() + rejected_df.count() == 200_000
    )
    assert passing_df.count() - 10_000 <= most_passing * 190_000
    assert key_filter.blocks is None or key_filter.blocks.count() <= most_blocks


def test_handles_null_keys_mixed_integer_types_and_empty_batch(spark):
    df = create_df(spark, [(1,), (2,), (None,), (2**40,)], "key long")
    batch_df = create_df(spark, [(1,), (None,)], "key int")
    assert {(1,), (None,)} <= set(
        collect_sorted_rows(KeyFilter.of(batch_df, ["key"]).passing(df))
    ) - {(2,)}
    assert KeyFilter.of(batch_df.limit(0), ["key"]).passing(df).isEmpty()


def count_shuffled_rows(plan) -> int:
    """Return the total row count written by all shuffles in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_day_merge_shuffle_is_bounded_by_contacts_and_matching_applies(
    spark, medium_dir
):
    workspace = Workspace.open(spark, medium_dir).stored(
        [ENRICHED_APPLIES, ENRICHED_CONTACTS]
    )
    day = date(2024, 3, 20)
    merged_df = workspace.build(CONTACTS_APPLIES, Days.of([day]))
    assert "LeftSemi" in get_executed_plan(merged_df)

    contacts_df = workspace.read(ENRICHED_CONTACTS, Days.of([day]))
    applies_df = workspace.read(ENRICHED_APPLIES)
    matched_count = applies_df.join(
        contacts_df, ["usr_id", "vag_id"], "left_semi"
    ).count()
    shuffled_count = count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan())
    assert (
        shuffled_count
        <= matched_count + 4 * contacts_df.count() + 0.002 * applies_df.count()
        < applies_df.count() / 20
    )
    expected = [
        row
        for row in get_expected_rows("merge_contacts_applies", medium_dir)
        if row["contact_date"] == day
    ]
    assert expected and sorted(merged_df.toArrow().to_pylist(), key=str) == sorted(
        expected, key=str
    )
