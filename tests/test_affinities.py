"""Tests for item affinity matrix multiplication, checked against directly computed sums."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import create_df
from vagalake.operators.affinities import make_affinity_multiplier
from vagalake.session import ScratchSpace

NAMES = ["x0", "x1"]


@pytest.mark.parametrize("block_links", [25, 1000])
def test_product_matches_reference_with_and_without_blocking(spark, block_links):
    rng = np.random.default_rng(3)
    pairs = [
        (f"ad {rng.integers(40)}", basket)
        for basket in range(50)
        for _ in range(1 + basket % 4)
    ]
    pairs += [(f"ad {ad}", 99) for ad in range(40)] + [
        (None, 1),
        ("without a row", 2),
        ("ad 1", None),
    ]
    links = [(*pair, float(rng.normal())) for pair in pairs]
    item_vectors = {f"ad {ad}": rng.normal(size=2) for ad in range(42)}

    valid_links = [
        link for link in links if link[0] in item_vectors and link[1] is not None
    ]
    basket_sums = defaultdict(float)
    expected = defaultdict(float)
    for item, basket, _ in valid_links:
        basket_sums[basket] += item_vectors[item]
    for item, basket, gain in valid_links:
        expected[item] += gain * basket_sums[basket]

    vectors_df = create_df(
        spark,
        [(item, *vector.tolist()) for item, vector in item_vectors.items()],
        "item string, x0 double, x1 double",
    )
    with ScratchSpace() as scratch:
        links_df = scratch.store(
            create_df(
                spark,
                valid_links + links[-3::2],
                "item string, basket long, gain double",
            ),
            "links",
        )
        result = (
            make_affinity_multiplier(links_df, NAMES, scratch, block_links)(vectors_df)
            .dropna()
            .collect()
        )
    assert sorted(item for item, *_ in result) == sorted(expected)
    for item, *vector in result:
        assert vector == pytest.approx(expected[item].tolist(), rel=1e-12, abs=1e-12)


def test_item_vector_is_shuffled_once_per_block_not_per_link(spark):
    link_id = F.col("id")
    basket = F.floor(link_id / 5)
    item = basket % 8 * 10 + (F.floor(basket / 8) + link_id % 5) % 10
    links_df = spark.range(4000).select(
        F.xxhash64(item).alias("item"), basket.alias("basket"), F.lit(1.0).alias("gain")
    )
    with ScratchSpace() as scratch:
        links_df = scratch.store(links_df, "links")
        vectors_df = scratch.store(
            links_df.select("item").distinct().withColumn("x0", F.lit(1.0)), "vectors"
        )
        product_df = make_affinity_multiplier(
            links_df, ["x0"], scratch, block_links=500
        )(vectors_df)
        assert [row.x0 for row in product_df.collect()] == [250.0] * 80
        assert (
            max_shuffle_rows_with_column(
                product_df._jdf.queryExecution().executedPlan(), "x0"
            )
            == 80
        )


def max_shuffle_rows_with_column(plan, column: str) -> int:
    """Return the maximum row count written by any shuffle containing the column in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return max_shuffle_rows_with_column(plan.executedPlan(), column)
    if node_type.endswith("QueryStageExec"):
        return max_shuffle_rows_with_column(plan.plan(), column)
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    counts = [max_shuffle_rows_with_column(child, column) for child in children]
    if node_type == "ShuffleExchangeExec" and column in plan.schema().fieldNames():
        counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return max(counts, default=0)
