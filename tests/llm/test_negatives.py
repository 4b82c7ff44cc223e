"""Tests for hard negative mining with spanning-tree bounds, against brute-force pairwise scoring."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np

from tests.comparing import collect_sorted_rows
from tests.frames import create_df
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_EMBEDDINGS,
    create_edge_case_embeddings,
    read_table_rows,
)
from vagalake.llm.anchor_tree import AnchorTree, TopKWindow
from vagalake.llm.negatives import hard_negatives, mine_negatives


def reference_triplets(rows: list[tuple], is_anchor) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(math.floor(256 * entry) for entry in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    }
    triplets = []
    for anchor_id, anchor_vector, label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scores = (
            sum(a * b for a, b in zip_longest(anchor_vector, row[1], fillvalue=0))
            for row in valid_rows
        )
        ranked = sorted(
            (-score, row[0], row[2] == label) for score, row in zip(scores, valid_rows)
        )
        for positive_score, positive_id in [
            (-score, vec_id)
            for score, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ][:5]:
            negatives = [
                row
                for row in ranked
                if not row[2]
                and 30 * positive_score <= -100 * row[0] <= 90 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, -row[0])
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return sorted(triplets)


def generate_clustered_vectors(count: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(6, 8))[rng.integers(6, size=count)] + rng.normal(
        0, noise_std, (count, 8)
    )


def test_bounds_prune_most_pairs_for_similar_anchors_without_missing_scores_in_window():
    anchors, candidates = (
        np.floor(256 * generate_clustered_vectors(*args))
        for args in ((200, 0.01), (1000, 1.0))
    )
    scores, (low, high) = anchors @ candidates.T, (100_000, 150_000)
    rescored = np.zeros(scores.shape, bool)
    for anchor, candidate_indices, exact_scores in AnchorTree(anchors).scan(
        candidates, [[TopKWindow(1, low, high)]] * len(anchors)
    ):
        assert (exact_scores == scores[anchor, candidate_indices]).all()
        rescored[anchor, candidate_indices] = True
    assert rescored[(low <= scores) & (scores <= high)].all() and rescored.mean() < 0.2


def test_handles_ties_duplicates_and_multiple_blocks(spark):
    vectors = np.round(generate_clustered_vectors(600, 0.3)) / 4
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, vec_id % 5 % 3)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = create_df(spark, rows + rows[:50], EMBEDDINGS_SCHEMA).repartition(4)
    result = mine_negatives(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, anchors_per_block=16
    )
    assert collect_sorted_rows(result) == reference_triplets(
        rows, lambda vec_id: vec_id % 20 == 0
    )


def test_query_matches_brute_force(spark, large_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(large_dir, "embeddings")
    ]
    assert collect_sorted_rows(hard_negatives(spark, large_dir)) == reference_triplets(
        rows, lambda vec_id: vec_id % 100 == 0
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    embeddings_df = create_edge_case_embeddings(spark)
    expected = reference_triplets(EDGE_CASE_EMBEDDINGS, lambda _: True)
    assert (
        expected
        and collect_sorted_rows(mine_negatives(embeddings_df, embeddings_df))
        == expected
    )
    assert (
        mine_negatives(embeddings_df.limit(0), embeddings_df).isEmpty()
        and mine_negatives(embeddings_df, embeddings_df.limit(0)).isEmpty()
    )
