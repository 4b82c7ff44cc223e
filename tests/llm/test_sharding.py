"""Tests for k-d tree sharding: balanced byte sizes, compact leaves, and contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.frames import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.sharding import (
    assign_shards,
    balanced_shards,
    with_shards,
    write_shards,
)


def assert_contiguous_slots(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def read_ids_per_file(shard_dir) -> list[list[int]]:
    return [
        pq.ParquetFile(file).read()["doc_id"].to_pylist()
        for file in sorted(shard_dir.glob("*.parquet"))
    ]


def test_splits_widest_dimension_at_byte_weighted_median(spark):
    # Documents in the two leftmost grid columns are three times the size of the rest, so they hold half the bytes.
    cells = list(product(range(8), range(8)))
    rows = [
        (n, f"{n:09}" if x >= 2 else f"{n:029}", x, 1000.0 * y)
        for n, (x, y) in enumerate(cells)
    ]
    assignments = assign_shards(
        create_df(spark, rows, "doc_id long, text string, x int, y double"),
        ["x", "y"],
        target_bytes=240,
    )
    assert collect_by_doc_id(assignments, "shard") == {
        n: 2 * (x >= 2) + (y >= 4) for n, (x, y) in enumerate(cells)
    }


@pytest.mark.usefixtures("as_if_large")
def test_splits_skewed_group_and_colocates_small_groups(spark):
    rows = [
        (
            n,
            generate_text(n // 6 if n % 2 else -999, 20),
            "en",
            f"source{n % 5 // 4}",
            0,
        )
        for n in range(3000)
    ]
    assignments = assign_shards(
        create_df(spark, rows, DOCUMENTS_SCHEMA), shards=3
    ).toPandas()
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 3] * 3, rel=0.03
    )
    assert (
        assignments[assignments.doc_id % 2 == 1].groupby("text_crc32").shard.nunique()
        == 1
    ).all()
    assert_contiguous_slots(assignments)


@pytest.mark.usefixtures("as_if_large")
def test_balances_duplicates_with_null_or_identical_ids(spark):
    rows = [(n, generate_text(n, 20), "en", "web", 0) for n in range(1000)]
    rows += [
        (None, generate_text(1001, 20), "en", "web", 0),
        (7, generate_text(1002, 20), "en", "web", 0),
    ] * 1000
    assignments = assign_shards(
        create_df(spark, rows, DOCUMENTS_SCHEMA), shards=4
    ).toPandas()
    assert len(assignments) == len(rows)
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 4] * 4, rel=0.03
    )
    assert_contiguous_slots(assignments)


def reference_shard_assignments(
    rows: list[tuple], num_shards: int, spans: list[float], first_shard: int = 0
) -> dict[int, int]:
    """Assign each (id, text, *point) row to a shard by recursively splitting at the byte-weighted median."""
    if num_shards == 1:
        return {row[0]: first_shard for row in rows}
    widths = [
        (max(values) - min(values)) / span
        for values, span in zip(list(zip(*rows))[2:], spans)
    ]
    rows = sorted(
        rows,
        key=lambda row: (
            row[2 + widths.index(max(widths))],
            zlib.crc32(row[1].encode()),
        ),
    )
    sizes = [len(row[1]) + 1 for row in rows]
    left_shards = num_shards // 2
    split_index = sum(
        sum(sizes[:i]) + size / 2 <= sum(sizes) * (left_shards / num_shards)
        for i, size in enumerate(sizes)
    )
    return reference_shard_assignments(
        rows[:split_index], left_shards, spans, first_shard
    ) | reference_shard_assignments(
        rows[split_index:], num_shards - left_shards, spans, first_shard + left_shards
    )


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(n, rng.randint(5, 15)), rng.randrange(9), rng.gauss(0, 50))
        for n in range(1200)
    ]
    spans = [max(values) - min(values) for values in list(zip(*rows))[2:]]
    docs = create_df(spark, rows, "doc_id long, text string, x int, y double")
    total_bytes = sum(len(row[1]) + 1 for row in rows)
    assert collect_by_doc_id(
        assign_shards(docs, ["x", "y"], total_bytes // 7 + 1), "shard"
    ) == reference_shard_assignments(rows, 7, spans)


@pytest.mark.parametrize(("copies", "parted"), [(240, False), (500, True)])
def test_group_at_median_is_split_only_if_it_exceeds_shard_capacity(
    spark, copies, parted
):
    rows = [(n, f"{n:09}", n) for n in range(800)] + [
        (1000 + n, "same text", 400) for n in range(copies)
    ]
    assignments = assign_shards(
        create_df(spark, rows, "doc_id long, text string, x int"), ["x"], shards=4
    ).toPandas()
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 4] * 4, rel=0.01
    )
    assert assignments[assignments.doc_id >= 1000].shard.nunique() == 1 + parted
    assert (assignments.split_group == (assignments.doc_id >= 1000) & parted).all()


def test_query_produces_sixteen_balanced_shards(spark, large_dir):
    assignments = balanced_shards(spark, large_dir).toPandas()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(large_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted(zip(assignments.doc_id, assignments["size"], assignments.text_crc32))
        == expected
    )
    expected_sizes = dict.fromkeys(range(16), assignments["size"].sum() / 16)
    assert dict(assignments.groupby("shard")["size"].sum()) == pytest.approx(
        expected_sizes, rel=0.05
    )
    assert_contiguous_slots(assignments)


def test_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    docs = create_edge_case_documents(spark)
    assignments = assign_shards(docs, shards=2)
    assert_contiguous_slots(assignments.toPandas())
    write_shards(with_shards(docs, assignments), str(tmp_path / "shards"))
    for shard in range(2):
        expected_ids = [
            row.doc_id
            for row in assignments.where(assignments.shard == shard)
            .orderBy("slot")
            .collect()
        ]
        assert (
            sum(read_ids_per_file(tmp_path / f"shards/shard={shard}"), [])
            == expected_ids
        )
    assert assignments.count() == len(EDGE_CASE_DOCUMENTS)


@pytest.mark.usefixtures("as_if_large")
def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(4000).selectExpr("id AS doc_id", "0 AS shard", "3999 - id AS slot"),
        f"{tmp_path}/shards",
    )
    ids_per_file = read_ids_per_file(tmp_path / "shards/shard=0")
    assert max(map(len, ids_per_file)) < 1000 and sum(ids_per_file, []) == list(
        reversed(range(4000))
    )


def test_preserves_columns_of_rows_with_same_id_and_text(spark):
    rows = [
        (None, "same", "en", "web", 4),
        (None, "same", "fr", "forum", 4),
        (1, None, "de", "web", 0),
    ]
    rows += [(1, "", "de", "web", 0)] * 2
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "map('from', source) AS `crawl.info`", "'old' AS SHARD"
    )
    sharded_rows = with_shards(docs, assign_shards(docs, shards=1)).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(rows)
    assert all(
        row["crawl.info"] == {"from": row.source} and row.SHARD_input == "old"
        for row in sharded_rows
    )
    assert sorted(row.slot for row in sharded_rows) == list(range(len(rows)))


def test_empty_table_has_no_shards(spark):
    assert assign_shards(documents(spark, []), shards=2).isEmpty()
