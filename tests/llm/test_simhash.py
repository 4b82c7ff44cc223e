"""Tests for SimHash fingerprints and Hamming distance search, against brute force."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    group_correlated_bits,
    hamming_links,
    plan_partitions,
)
from vagalake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_texts,
    near_duplicate_groups,
    simhash_components,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component_by_node.items()}


@given(st.lists(st.none() | st.text("aB É\t\n\x0b\u00a0"), min_size=1, max_size=5))
def test_fingerprints_match_reference(texts):
    actual = (
        fingerprint_texts(pa.array(texts, pa.string()), 3).to_numpy().view(np.uint64)
    )
    assert actual.tolist() == list(map(plain_fingerprint, texts))


def test_bit_counts_accumulate_across_chunks_of_long_text():
    texts = ["short one", generate_text(1, 140_000), None, generate_text(2, 30)]
    assert fingerprint_texts(pa.array(texts), 3).to_numpy().view(
        np.uint64
    ).tolist() == [*map(plain_fingerprint, texts)]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(distance):
    costs = (
        np.random.default_rng(distance)
        .exponential(size=(3, distance + 1))
        .cumsum(axis=1)
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, distance + 1), repeat=3)
        if sum(allocation) == distance - 2
    ]
    expected = min(
        valid_allocations,
        key=lambda allocation: sum(
            cost[threshold]
            for cost, threshold in zip(costs, allocation)
            if threshold >= 0
        ),
    )
    assert allocate_thresholds(costs, distance)[1] == expected


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    groups = group_correlated_bits(0.5 * (parity[:, None] == parity), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_low_selectivity_bits_are_not_probed(spark):
    fingerprint_expr = (
        "shiftleft(xxhash64(id), 21) | if(id % 2 = 0, 2097151, 0) AS fingerprint"
    )
    plan = plan_partitions(spark.range(20_000).selectExpr(fingerprint_expr), 2)
    assert sum(partition.threshold for partition in plan) == 2 - len(plan) + 1
    assert sorted(
        next(partition.bits for partition in plan if partition.threshold < 0)
    ) == list(range(21))


@pytest.mark.parametrize(
    ("thresholds", "max_bucket"),
    [((0, 0, 0), 60), ((1, 0), 1000), ((-1, 2, -1, -1), 1000)],
)
def test_each_allocation_matches_brute_force_components_with_skewed_buckets(
    spark, thresholds, max_bucket
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(10)]
    near_duplicates = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 20
    ]
    skewed_fingerprints = [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(43, 64), 4))
        for _ in range(150)
    ]
    fingerprints = (
        np.array(sorted({*near_duplicates, *skewed_fingerprints}), np.uint64)
        .view(np.int64)
        .tolist()
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]

    bit_groups = np.array_split(np.arange(64), len(thresholds))
    partitions = [
        Partition(tuple(bits.tolist()), threshold)
        for bits, threshold in zip(bit_groups, thresholds)
    ]
    edges = hamming_links(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        partitions,
        2,
        max_bucket,
    ).collect()
    assert components(fingerprints, edges) == components(fingerprints, expected_edges)


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    component_ids = components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    actual = collect_by_doc_id(
        simhash_components(spark, medium_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    docs = create_edge_case_documents(spark)
    groups = near_duplicate_groups(docs)
    assert groups.count() == len(EDGE_CASE_DOCUMENTS)
    assert collect_by_doc_id(groups, "component_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        None: None,
        -7: -7,
        8: 8,
        9: 9,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -7,
        1,
        4,
        8,
        9,
        None,
    ]


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
