"""Repeated multiplication of item vectors by the affinity matrix derived from basket co-occurrence.

Each multiplication is a sum per basket followed by a sum per item. With joins, each sum shuffles a full vector row
for nearly every link. Instead, whole baskets are partitioned into blocks once, co-locating those that share items.
An item's row is then shuffled to and from each block containing it only once, regardless of its link count there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import with_running_totals
from vagalake.session import ScratchSpace

# Target links per block. A task holds one block (fewer than twice this many links) and two vector rows per item.
BLOCK_LINKS = 1_000_000
# Number of hops to search for a basket's neighbours.
HOPS = 3


def make_affinity_multiplier(
    links: DataFrame,
    names: Sequence[str],
    scratch: ScratchSpace,
    block_links: int = BLOCK_LINKS,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that multiplies vectors (one row per ``item``, columns ``names``) by the affinity matrix.

    ``links`` is a materialized table of ``item``, ``basket`` and ``gain``. An item's output row is the sum, over its
    links, of the gain times the sum of that basket's item rows. Inputs that fit in one block, and baskets larger than
    a block, fall back to joins. The returned function reads tables stored in ``scratch``.
    """
    if links.count() <= block_links:
        return partial(_multiply_by_joins, links, names)
    assigned = _assign_blocks(
        links.dropna(subset=["item", "basket"]), scratch, block_links
    )
    blocks = assigned.filter(F.col("block").isNotNull())
    oversized = assigned.filter(F.col("block").isNull()).drop("block")
    held = scratch.store(blocks.select("block", "item").distinct(), "held")
    multipliers = [partial(_multiply_by_blocks, blocks, held, names)]
    if not oversized.isEmpty():
        multipliers.append(partial(_multiply_by_joins, oversized, names))

    def multiply(vectors: DataFrame) -> DataFrame:
        partial_products = reduce(
            DataFrame.unionByName, (multiplier(vectors) for multiplier in multipliers)
        )
        return partial_products.groupBy("item").agg(
            *(F.sum(name).alias(name) for name in names)
        )

    return multiply


def _multiply_by_joins(
    links: DataFrame, names: Sequence[str], vectors: DataFrame
) -> DataFrame:
    basket_sums = (
        lookup_join(links, vectors, ["item"], "inner")
        .groupBy("basket")
        .sum(*names)
        .toDF("basket", *names)
    )
    weighted_sums = (F.sum(F.col(name) * F.col("gain")).alias(name) for name in names)
    return (
        lookup_join(links, basket_sums, ["basket"], "inner")
        .groupBy("item")
        .agg(*weighted_sums)
    )


def _multiply_by_blocks(
    blocks: DataFrame, held: DataFrame, names: Sequence[str], vectors: DataFrame
) -> DataFrame:
    """Compute each block's partial product. ``held`` contains the distinct (``block``, ``item``) pairs."""

    def multiply_block(links: pa.Table, item_vectors: pa.Table) -> pa.Table:
        links = links.append_column(
            "row", pc.index_in(links["item"], item_vectors["item"].combine_chunks())
        ).drop_null()
        row_index = links["row"].to_numpy().astype(np.intp)
        gain = links["gain"].to_numpy()
        basket_index = np.unique(links["basket"].to_numpy(), return_inverse=True)[1]
        basket_sums = (
            np.bincount(basket_index, item_vectors[name].to_numpy()[row_index])
            for name in names
        )
        weighted_sums = [
            np.bincount(row_index, total[basket_index] * gain, len(item_vectors))
            for total in basket_sums
        ]
        return pa.table(
            [
                item_vectors["item"],
                *(pa.array(column, pa.float64()) for column in weighted_sums),
            ],
            ["item", *names],
        )

    block_vectors = lookup_join(held, vectors, ["item"], "inner")
    cogrouped = blocks.groupBy("block").cogroup(block_vectors.groupBy("block"))
    return cogrouped.applyInArrow(multiply_block, vectors.select("item", *names).schema)


def _assign_blocks(
    links: DataFrame, scratch: ScratchSpace, block_links: int
) -> DataFrame:
    """Add each basket's ``block`` to its links, or null if the basket is larger than a block.

    Baskets are sorted in shingle order (Chierichetti et al., 2009): by the minimum item hash within each hop
    distance, largest distance first. The sorted baskets are split evenly, so blocks are balanced for any input.
    """
    with ScratchSpace() as hop_scratch:
        initial_hashes = F.array(F.min(F.xxhash64("item"))).alias("near")
        baskets = hop_scratch.store(
            links.groupBy("basket").agg(F.count("*").alias("size"), initial_hashes),
            "near",
        )
        pairs = links.select("item", "basket")
        for _ in range(HOPS):
            link_hashes = lookup_join(
                pairs,
                baskets.select("basket", F.col("near")[0].alias("least")),
                ["basket"],
                "inner",
            )
            item_hashes = link_hashes.groupBy("item").agg(F.min("least").alias("least"))
            basket_hashes = (
                lookup_join(pairs, item_hashes, ["item"], "inner")
                .groupBy("basket")
                .agg(F.min("least").alias("least"))
            )
            min_hashes = F.concat(F.array("least"), "near").alias("near")
            baskets = hop_scratch.store(
                baskets.join(basket_hashes, "basket").select(
                    "basket", "size", min_hashes
                ),
                "near",
            )
        sort_keys = {f"near_{hop}": F.col("near")[hop] for hop in range(HOPS + 1)}
        eligible = (
            baskets.filter(F.col("size") <= block_links)
            .withColumns(sort_keys)
            .drop("near")
        )
        cumulative = with_running_totals(
            eligible, [], [*sort_keys, "basket"], {"links": F.col("size")}
        )
        assignments = cumulative.select(
            "basket", F.floor((F.col("running_links") - 1) / block_links).alias("block")
        )
        return scratch.store(lookup_join(links, assignments, ["basket"]), "blocks")
