"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.frames import create_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.session import run_concurrently, get_shared_dir
from vagalake.sources.files import Folder


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, input_dir):
            stage_inputs.append({row.doc_id: row.asDict() for row in docs.collect()})
            return stage(session, docs, input_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    shared_dir = Folder(spark, get_shared_dir(spark))
    existing_markers = set(shared_dir.matching("*/_SUCCESS"))
    sharded_rows = corpus_pipeline.run(spark, medium_dir).collect()
    assert [
        name.partition("-")[0]
        for name in set(shared_dir.matching("*/_SUCCESS")) - existing_markers
    ] == ["sharding"]
    raw, non_toxic, deduplicated, decontaminated, mixed = stage_inputs
    assert all(
        current.items() < previous.items()
        for previous, current in pairwise(stage_inputs)
    )

    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table_rows(medium_dir, "labels")
    )
    assert (
        outcome_counts[1, False] > 3 * outcome_counts[1, True]
        and not outcome_counts[0, False]
    )

    texts = {row["text"] for row in non_toxic.values()}
    assert (
        0.98 * len(texts)
        <= len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
    )

    benchmark_items = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    assert decontaminated == {
        doc_id: row
        for doc_id, row in deduplicated.items()
        if not any(item in row["text"] for item in benchmark_items)
    }

    def english_share(docs: dict) -> float:
        return sum(row["lang"] == "en" for row in docs.values()) / len(docs)

    assert 0.4 * len(decontaminated) < len(mixed) < 0.6 * len(
        decontaminated
    ) and english_share(mixed) < english_share(raw)
    assert sorted(row.doc_id for row in sharded_rows) == sorted(mixed) and {
        row.shard for row in sharded_rows
    } == set(range(16))


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write label and benchmark tables for the edge-case documents. Both contain nulls and duplicate rows."""
    input_dir = tmp_path_factory.mktemp("odd")
    labels = [(1, 0, 0), (2, None, None), (4, 1, 0), (4, 1, 0), (8, 1, 1), (None, 1, 1)]
    pq.write_table(
        create_arrow_table(labels, "doc_id long, quality int, toxic int"),
        input_dir / "labels.parquet",
    )
    benchmark_items = [
        (1, None),
        (None, generate_text(6, 20)),
        (None, generate_text(6, 20)),
    ]
    pq.write_table(
        create_arrow_table(benchmark_items, "item_id long, text string"),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("toxicity", 10),
        ("simhash_near_dedup", 6),
        ("benchmark_decontamination", 9),
        ("mixing", None),
        ("sharding", 10),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, odd_dir, name, rows_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_edge_case_documents(spark)
    result, empty_result = run_concurrently(
        spark, lambda df: stage(spark, df, odd_dir).toArrow(), [docs, docs.limit(0)]
    )
    assert result.column_names == empty_result.column_names and len(empty_result) == 0
    assert [
        column.removesuffix("_input")
        for column in result.column_names[: len(docs.columns)]
    ] == docs.columns
    assert len(result.column_names) == len(docs.columns) or name == "sharding"
    assert (
        len(result) == rows_kept
        if rows_kept
        else 0 < len(result) < len(EDGE_CASE_DOCUMENTS)
    )
