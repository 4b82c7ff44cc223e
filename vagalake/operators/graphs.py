"""Connected components and PageRank, implemented as joins and aggregations over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.operators.joins import lookup_join
from vagalake.session import write_scratch

STEPS_PER_WRITE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with ``component``, a representative node.

    Each iteration merges nodes into their lowest-hash neighbour and contracts the graph to the edges between
    merged groups (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). The hash is reseeded every time,
    so even a long chain converges in a logarithmic number of iterations. Adjacency lists are never collected.
    """
    edges = write_scratch(edges.select("a", "b").dropna(), "edges")
    leader_history: list[DataFrame] = []
    while True:
        leaders = write_scratch(
            _lowest_neighbours(edges, seed=len(leader_history)), "leaders"
        )
        leader_history.append(leaders)
        edges = write_scratch(_contract_edges(edges, leaders), "edges")
        if edges.isEmpty():
            break

    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        merged = lookup_join(leaders, labels.toDF("component", "_final"), ["component"])
        labels = merged.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.least(*endpoints).alias("_lower"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("_lower")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"_{endpoint}"), [endpoint], "inner"
        )
    cross_group_edges = edges.filter(F.col("_a") != F.col("_b"))
    return cross_group_edges.select(
        F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")
    ).distinct()


def bipartite_rank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Compute ``degree`` and PageRank (``rank``, initially 1) for one side of an undirected bipartite graph.

    ``edges`` must be distinct, with one node column per side. Each side's ranks depend only on the other side's
    previous ranks, so each iteration computes only the side that the final result depends on.
    """
    edges = write_scratch(edges.select(ranked_col, other_col), "edges")
    src_col, dst_col = (
        (ranked_col, other_col) if iterations % 2 == 0 else (other_col, ranked_col)
    )
    ranks = edges.groupBy(src_col).agg(
        F.count("*").alias("degree"), F.lit(1.0).alias("rank")
    )
    for step in range(1, iterations + 1):
        contributions = ranks.select(
            src_col, (F.col("rank") / F.col("degree")).alias("_share")
        )
        ranks = (
            lookup_join(edges, contributions, [src_col], "inner")
            .groupBy(dst_col)
            .agg(
                F.count("*").alias("degree"),
                (1 - damping + damping * F.sum("_share")).alias("rank"),
            )
        )
        src_col, dst_col = dst_col, src_col
        if step % STEPS_PER_WRITE == 0 and step < iterations:
            ranks = write_scratch(ranks, "ranks")
    return ranks
