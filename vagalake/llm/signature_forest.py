"""Distributed dual-tree traversal of one signature tree per cell, with the upper levels stored as DataFrames.

Each cell's sets are partitioned into blocks that fit in a task. The levels within a block are built and traversed in
that task (:mod:`vagalake.llm.signature_tree`), and most cells are a single block. In an oversized cell, the blocks
form the leaves of an upper tree, which is traversed level by level using joins. Each node pair is

- pruned, if the overlap upper bound from the OR-combined bitmaps and size ranges is too low;
- accepted in bulk, if all descendant sets contain enough of the cell's *core* (the tokens found in most of its sets)
  that any two must be similar. This resolves a large near-duplicate group without pairwise comparisons;
- or otherwise expanded, down to block pairs, each of which is processed by one task.

Links are counted in place and reduced to just enough edges to preserve connectivity. The full edge list is never
materialized.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagalake.llm.buckets import map_buckets
from vagalake.llm.signature_tree import (
    Level,
    JaccardThreshold,
    exact_bitmaps,
    merge_groups,
    shared_bits,
    similar_pairs,
)
from vagalake.llm.words import run_starts
from vagalake.llm.workers import Batches, prepare_workers
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import with_running_totals
from vagalake.session import ScratchSpace

# A set's weight is its token count plus this overhead, which bounds both the sets and the tokens per block.
SET_WEIGHT = 256
BLOCK_WEIGHT = 2**18
BLOCKS_FAN_OUT = 16
# Width of Spark's bitmaps. The upper levels map tokens to bits modulo this width.
FOLDED_BITS = 2**15
MEMBER_COLUMNS = ["set_id", "size", "copies", "tokens", "earlier"]
LINK_SCHEMA = "set_id long, links long, linked_to long"
# Min/max statistics that each node stores for its descendant sets.
MIN_COLUMNS = ("least_size", "least_in_core", "least_home", "first_set")
MAX_COLUMNS = (
    "greatest_size",
    "greatest_home",
    "most_tokens",
    "most_folded_away",
    "core_size",
)


def link_cells(
    members: DataFrame,
    threshold: JaccardThreshold,
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return rows of ``set_id``, a partial ``links`` count, and ``linked_to``, a directly or transitively linked set.

    ``members`` has one row per ``cell`` and set, with the set's ``size``, the ``tokens`` it shares with any other set,
    the number of ``copies`` that a link to it counts for, its ``earlier`` cells, and the ``cell_weight``. A pair that
    shares an earlier cell is handled there instead. Summing ``links`` by ``set_id`` gives each set's total.
    """
    is_oversized = F.col("cell_weight") > block_weight
    bucketed = members.filter(~is_oversized).select(
        F.col("cell").alias("bucket"), F.lit(0).alias("side"), *MEMBER_COLUMNS
    )
    link_dfs = []
    if not members.filter(is_oversized).isEmpty():
        blocked = scratch.store(
            _assign_blocks(members.filter(is_oversized), block_weight), "blocks"
        )
        candidates, accepted = _traverse(
            _build_levels(blocked, scratch), threshold, scratch
        )
        bucketed = bucketed.unionByName(_block_pairs(blocked, candidates))
        link_dfs = [
            _accepted_links(blocked, pairs, height)
            for height, pairs in accepted.items()
        ]
    return reduce(
        DataFrame.unionByName,
        link_dfs,
        map_buckets(bucketed, partial(_join_buckets, threshold), LINK_SCHEMA),
    )


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign block numbers (``node``) within each cell, co-locating sets by ``home``, size and core overlap.

    ``home`` is the first cell that a set belongs to.
    """
    token_counts = (
        members.select("cell", F.explode("tokens").alias("token"))
        .groupBy("cell", "token")
        .count()
    )
    counted = lookup_join(
        token_counts,
        members.groupBy("cell").agg(F.count("*").alias("sets")),
        ["cell"],
        "inner",
    )
    cores = (
        counted.filter(2 * F.col("count") > F.col("sets"))
        .groupBy("cell")
        .agg(F.collect_list("token").alias("core"))
    )
    core = F.coalesce("core", F.array().cast("array<long>"))
    enriched = lookup_join(members, cores, ["cell"]).select(
        "cell",
        *MEMBER_COLUMNS,
        F.coalesce(F.get("earlier", 0), "cell").alias("home"),
        F.size(F.array_intersect("tokens", core)).alias("in_core"),
        F.size(core).alias("core_size"),
    )
    # Cap each set's weight at the block weight to keep block numbers contiguous.
    weight = F.least(F.size("tokens") + SET_WEIGHT, F.lit(block_weight))
    ordered = with_running_totals(
        enriched, ["cell"], ["home", "size", "in_core", "set_id"], {"weight": weight}
    )
    return ordered.select(
        *enriched.columns,
        F.floor((F.col("running_weight") - weight) / block_weight).alias("node"),
    )


def _build_levels(blocked: DataFrame, scratch: ScratchSpace) -> list[DataFrame]:
    """Build the tree levels for all oversized cells, from the blocks up to the children of the largest cell's root."""
    bits = F.array_distinct(
        F.transform("tokens", lambda token: F.pmod(token, F.lit(FOLDED_BITS)))
    )
    folded = blocked.withColumn("bits", bits)
    stats = {
        "least_size": "size",
        "least_in_core": "in_core",
        "least_home": "home",
        "first_set": "set_id",
    }
    stats |= {
        "greatest_size": "size",
        "greatest_home": "home",
        "most_tokens": F.size("tokens"),
    }
    stats |= {
        "most_folded_away": F.size("tokens") - F.size("bits"),
        "core_size": "core_size",
    }
    aggs = [F.min(name).alias(name) for name in MIN_COLUMNS] + [
        F.max(name).alias(name) for name in MAX_COLUMNS
    ]
    aggs.append(F.sum("copies").alias("copies"))

    sets = folded.withColumns(
        {
            name: F.col(expr) if isinstance(expr, str) else expr
            for name, expr in stats.items()
        }
    )
    set_bits = folded.select("cell", "node", F.explode("bits").alias("bit"))
    bitmaps = set_bits.groupBy("cell", "node").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )
    levels = [
        scratch.store(
            sets.groupBy("cell", "node").agg(*aggs).join(bitmaps, ["cell", "node"]),
            "nodes",
        )
    ]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node := max_node // BLOCKS_FAN_OUT:
        parents = levels[-1].groupBy("cell", _ancestor(1).alias("node"))
        levels.append(
            scratch.store(
                parents.agg(*aggs, F.bitmap_or_agg("bitmap").alias("bitmap")), "nodes"
            )
        )
    return levels


def _traverse(
    levels: list[DataFrame], threshold: JaccardThreshold, scratch: ScratchSpace
) -> tuple[DataFrame, dict]:
    """Return the remaining candidate block pairs and the node pairs accepted at each height."""
    zero = F.lit(0).cast("long")
    pairs = (
        levels[-1].select("cell", zero.alias("left"), zero.alias("right")).distinct()
    )
    accepted = {}
    prepare_workers(pairs.sparkSession)
    for height, nodes in reversed(list(enumerate(levels))):
        for side, name in (("left", "own"), ("right", "other")):
            children = F.sequence(
                F.col(side) * BLOCKS_FAN_OUT, (F.col(side) + 1) * BLOCKS_FAN_OUT - 1
            )
            node_structs = nodes.select(
                "cell", F.col("node").alias(side), F.struct("*").alias(name)
            )
            pairs = lookup_join(
                pairs.withColumn(side, F.explode(children)),
                node_structs,
                ["cell", side],
                "inner",
            )
        candidates = pairs.filter(
            (F.col("left") <= F.col("right")) & _may_link(threshold)
        )
        node_stats = [
            F.col(name).dropFields("bitmap").alias(name) for name in ("own", "other")
        ]
        is_accepted = _must_link(threshold).alias("sure")
        flagged = scratch.store(
            candidates.select("cell", "left", "right", *node_stats, is_accepted),
            "pairs",
        )
        accepted[height], pairs = flagged.filter("sure"), flagged.filter(
            "not sure"
        ).select("cell", "left", "right")
    return pairs, accepted


def _may_link(threshold: JaccardThreshold) -> Column:
    """Check whether a node pair may contain similar sets not already handled in an earlier cell.

    Tokens of a set that collide on one bit could all be shared, so the overlap bound adds them to the shared bits.
    """
    left, right = F.col("own"), F.col("other")
    collisions = F.least(left.most_folded_away, right.most_folded_away)
    overlap = (
        F.arrow_udf(_shared_folded_bits, "long")(left.bitmap, right.bitmap) + collisions
    )
    overlap = F.least(overlap, left.most_tokens, right.most_tokens)
    same_home = F.least(left.least_home, right.least_home) == F.greatest(
        left.greatest_home, right.greatest_home
    )
    already_compared = same_home & (left.least_home != F.col("cell"))
    return ~already_compared & threshold.is_in_reach(
        overlap, left.least_size, right.least_size, F.greatest
    )


def _must_link(threshold: JaccardThreshold) -> Column:
    """Check whether the lower bound on shared core tokens guarantees that all set pairs under two nodes are similar.

    This must also be the first cell of every set on one side, so that no pair was counted in an earlier cell.
    """
    left = F.col("own")
    right = F.col("other")
    cell = F.col("cell")
    is_first_cell = [
        (node.least_home == cell) & (node.greatest_home == cell)
        for node in (left, right)
    ]
    min_overlap = left.least_in_core + right.least_in_core - left.core_size
    is_similar = threshold.is_reached(
        min_overlap, left.greatest_size, right.greatest_size
    )
    return (is_first_cell[0] | is_first_cell[1]) & is_similar


def _shared_folded_bits(left: pa.Array, right: pa.Array) -> pa.Array:
    words = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint64) for side in (left, right)
    )
    return pa.array(
        shared_bits(*(side.reshape(-1, FOLDED_BITS // 64) for side in words))
    )


def _ancestor(height: int) -> Column:
    return F.floor(F.col("node") / BLOCKS_FAN_OUT**height)


def _accepted_links(blocked: DataFrame, pairs: DataFrame, height: int) -> DataFrame:
    """Link each set under a node to all sets under its paired nodes, using ``first_set`` as a node's representative."""
    is_self = (F.col("left") == F.col("right")).alias("is_self")
    edges = pairs.select("cell", "own", "other", is_self)
    edges = edges.union(
        edges.filter(~F.col("is_self")).select("cell", "other", "own", "is_self")
    )
    node_totals = edges.groupBy("cell", F.col("own.node").alias("node")).agg(
        F.sum("other.copies").alias("gain"),
        F.max("is_self").alias("is_self"),
        F.min("other.first_set").alias("first"),
    )
    descendants = blocked.select(
        "cell", _ancestor(height).alias("node"), "set_id", "copies"
    )
    link_count = F.col("gain") - F.when(F.col("is_self"), F.col("copies")).otherwise(0)
    set_links = lookup_join(descendants, node_totals, ["cell", "node"], "inner").select(
        "set_id", link_count, "first"
    )
    node_links = pairs.select("own.first_set", F.lit(0), "other.first_set")
    return set_links.union(node_links).toDF("set_id", "links", "linked_to")


def _block_pairs(blocked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign the sets of each block pair to a separate bucket. A block paired with itself has only side 0."""
    bucket = F.xxhash64("cell", "left", "right").alias("bucket")
    left_df = pairs.select(
        "cell", F.col("left").alias("node"), bucket, F.lit(0).alias("side")
    )
    right_df = pairs.filter(F.col("left") != F.col("right")).select(
        "cell", "right", bucket, F.lit(1)
    )
    return blocked.join(left_df.union(right_df), ["cell", "node"]).select(
        "bucket", "side", *MEMBER_COLUMNS
    )


def _join_buckets(threshold: JaccardThreshold, rows: pa.RecordBatch) -> Batches:
    """Run the similarity join within each bucket.

    Leaves are sorted by their minimum token, which similar sets usually share, and then by size.
    """
    min_tokens = pc.list_element(rows["tokens"], 0).to_numpy()
    rows = rows.take(
        np.lexsort([rows["size"].to_numpy(), min_tokens, rows["side"], rows["bucket"]])
    )
    ids, sizes, copies, sides = (
        rows[name].to_numpy() for name in ("set_id", "size", "copies", "side")
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, stop in pairwise(
        [*run_starts(rows["bucket"].to_numpy()).tolist(), len(rows)]
    ):
        bucket, num_left = slice(start, stop), np.count_nonzero(sides[start:stop] == 0)
        leaves = exact_bitmaps(rows["tokens"][bucket]), sizes[bucket], sizes[bucket]
        earlier_cells = exact_bitmaps(rows["earlier"][bucket])
        right = (
            Level(*(values[num_left:] for values in leaves))
            if start + num_left < stop
            else None
        )
        groups = np.arange(stop - start)
        for left_idx, right_idx in similar_pairs(
            Level(*(values[:num_left] for values in leaves)), right, threshold
        ):
            right_idx = right_idx + num_left * (right is not None)
            is_new = shared_bits(earlier_cells[left_idx], earlier_cells[right_idx]) == 0
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
            np.add.at(
                link_counts[bucket],
                np.r_[left_idx, right_idx],
                copies[bucket][np.r_[right_idx, left_idx]],
            )
            groups = merge_groups(groups, left_idx, right_idx)
        roots[bucket] = start + groups
    yield pa.record_batch(
        [ids, link_counts, ids[roots]], ["set_id", "links", "linked_to"]
    ).filter(link_counts > 0)
