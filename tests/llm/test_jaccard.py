"""Tests for the signature-tree Jaccard similarity join, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm import signature_forest, signature_tree
from vagalake.llm.jaccard import cluster_by_jaccard, jaccard_components
from vagalake.llm.shingles import shingle_sets
from vagalake.llm.signature_tree import (
    Level,
    JaccardThreshold,
    exact_bitmaps,
    similar_pairs,
)

RESULT_COLUMNS = "n_shingles", "component_id", "n_links"


def reference_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_components(
    texts: dict[int, str | None], shingle_size: int = 5
) -> dict[int, tuple]:
    shingles = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= 80 * (
            len(left) + len(right) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    }


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i : i + 1] = rng.choice([[], ["new"], [f"new{seed}"]])
    return " ".join(words)


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "A", "a\0", "É", " ", "\t", "long" * 7])).map(
            "".join
        )
    )
)
def test_shingles_are_equal_iff_words_match(texts):
    shingles, sizes = shingle_sets(pa.array(texts, pa.string()), 2)
    expected = [reference_shingles(text, 2) for text in texts]
    assert sizes.tolist() == list(map(len, expected)) and len(
        set(shingles.tolist())
    ) == len(frozenset().union(*expected))


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_matches_brute_force(sets, threshold_pct):
    sizes = np.array(list(map(len, sets)))
    leaves = Level(exact_bitmaps(pa.array(map(sorted, sets))), sizes, sizes)
    actual = [
        pair
        for tile in similar_pairs(leaves, None, JaccardThreshold(threshold_pct))
        for pair in zip(*tile)
    ]
    pairs = combinations(enumerate(sets), 2)
    assert sorted(actual) == [
        (a, b)
        for (a, s), (b, t) in pairs
        if 100 * len(s & t) >= threshold_pct * len(s | t)
    ]


def test_inner_nodes_prune_most_pairs(monkeypatch):
    pair_counts = []
    shared_bits = signature_tree.shared_bits
    monkeypatch.setattr(
        signature_tree,
        "shared_bits",
        lambda a, b: pair_counts.append(len(a)) or shared_bits(a, b),
    )
    sets = [list(range(i // 2 * 10, i // 2 * 10 + 10)) for i in range(1000)]
    sizes = np.full(1000, 10)
    tiles = similar_pairs(
        Level(exact_bitmaps(pa.array(sets)), sizes, sizes), None, JaccardThreshold(80)
    )
    assert (
        sum(len(left_ids) for left_ids, _ in tiles) == 500 and sum(pair_counts) < 3000
    )


@pytest.mark.parametrize("block_weight", [2**18, 1500])
def test_clusters_near_duplicates_around_threshold_regardless_of_block_size(
    spark, block_weight
):
    texts = [
        apply_random_edits(generate_text(0, 40), seed, seed % 5) for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(1, 300), seed, 1) for seed in range(100)
    ] + [generate_text(1, 300).upper()] * 30
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(200, 260)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 50])
        for start in range(0, 350, 5)
    ]
    texts += ["a b c d e", "a b c d e f", "a b c d", "a  B", "a b", None, "", " "]
    clusters_df = cluster_by_jaccard(
        documents(spark, texts).repartition(3), 2, block_weight=block_weight
    )
    assert collect_by_doc_id(clusters_df, *RESULT_COLUMNS) == reference_components(
        dict(enumerate(texts)), 2
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison_tasks(
    spark, monkeypatch
):
    pair_counts = []
    block_pairs = signature_forest._block_pairs
    monkeypatch.setattr(
        signature_forest,
        "_block_pairs",
        lambda sets, pairs: pair_counts.append(pairs.count())
        or block_pairs(sets, pairs),
    )
    texts = [f"{generate_text(1, 100)} tail{i}" for i in range(2000)]
    clusters_df = cluster_by_jaccard(documents(spark, texts), block_weight=4000)
    assert set(collect_by_doc_id(clusters_df, *RESULT_COLUMNS).values()) == {
        (97, 0, 1999)
    } and pair_counts == [0]


def test_query_matches_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    assert collect_by_doc_id(
        jaccard_components(spark, medium_dir), *RESULT_COLUMNS
    ) == reference_components(texts)


def test_handles_edge_case_documents_and_empty_input(spark):
    clusters_df = cluster_by_jaccard(create_edge_case_documents(spark))
    assert clusters_df.count() == len(EDGE_CASE_DOCUMENTS)
    singletons = {
        row[0]: (len(reference_shingles(row[1])), row[0], 0)
        for row in EDGE_CASE_DOCUMENTS
    }
    assert collect_by_doc_id(clusters_df, *RESULT_COLUMNS) == singletons | {
        4: (76, 4, 2),
        5: (76, 4, 2),
    }
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()
