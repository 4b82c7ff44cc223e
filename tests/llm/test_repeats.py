"""Tests for the column-wise suffix sort and exact substring deduplication, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.bwt import build_suffix_indexes, round_files
from vagalake.llm.repeats import remove_repeats, repeated_passages


def reference_repeat_removal(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"1" * window
            seen.add(data[offset : offset + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (retained_bytes, [run.span() for run in re.finditer(b"1+", removal_mask)])
        )
    return results


BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes),
    min_size=1,
    max_size=8,
)


@given(st.lists(BYTE_STRINGS_STRATEGY, max_size=3))
def test_suffix_indexes_match_naive_suffix_sort(tmp_path_factory, collections):
    scratch_dir = tmp_path_factory.getbasetemp() / "sort files"
    with round_files(f"file:{scratch_dir}") as files:
        indexes = list(build_suffix_indexes(collections, files))
    assert not list(scratch_dir.iterdir())

    for strings, index in zip(collections, indexes, strict=True):
        positions = [
            divmod(suffix, max(map(len, strings)) + 1)
            for suffix in index.suffixes.tolist()
        ]
        suffixes = [strings[string_id][offset:] for string_id, offset in positions]
        assert len(set(positions)) == len(positions)
        assert suffixes == sorted(
            string[offset:] for string in strings for offset in range(len(string) + 1)
        )
        assert index.bwt.tolist() == [
            (b"\0" + strings[string_id])[offset] for string_id, offset in positions
        ]
        assert index.lcp.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]


@pytest.mark.parametrize("window", [1, 7, 12])
def test_removes_self_overlapping_repeats_in_small_alphabet_texts(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(120))) for _ in range(40)
    ] + ["ab" * 50]
    actual = collect_by_doc_id(
        remove_repeats(documents(spark, texts).repartition(3), window),
        "kept",
        "removed",
    )
    assert actual == dict(enumerate(reference_repeat_removal(texts, window)))


def test_frequent_passage_is_split_into_single_windows(spark):
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(seed, 20)[: 110 + seed]}{passage[seed % 7 : 95 + 2 * seed]}{generate_text(-seed - 99, 20)}"
        for seed in range(1, 50)
    ]
    actual = collect_by_doc_id(
        remove_repeats(documents(spark, texts), collection_strings=3), "kept", "removed"
    )
    assert actual == dict(enumerate(reference_repeat_removal(texts, 100)))


def test_heavily_duplicated_row_is_treated_as_one_document(spark):
    texts = [
        generate_text(1, 300),
        f"{generate_text(2, 300)} {generate_text(1, 100)}",
        generate_text(2, 50),
    ]
    rows = [(0, texts[0]), *[(1, texts[1])] * 2000, (2, texts[2])]
    counts_df = (
        remove_repeats(create_df(spark, rows, "doc_id long, text string"))
        .groupBy("doc_id", "kept", "removed")
        .count()
    )
    expected = [
        (*result, copies)
        for result, copies in zip(reference_repeat_removal(texts, 100), [1, 2000, 1])
    ]
    assert collect_by_doc_id(counts_df, "kept", "removed", "count") == dict(
        enumerate(expected)
    )


def test_texts_with_same_id_stay_distinct_on_hash_collision(spark):
    candidates_df = spark.range(300_000).selectExpr(
        "concat(repeat('a', int(id % 40)), md5(string(id))) AS text"
    )
    hash_groups_df = candidates_df.groupBy(F.hash("text")).agg(
        F.min("text"), F.max("text"), F.count("*").alias("texts")
    )
    texts = hash_groups_df.filter("texts = 2").orderBy("min(text)").first()[1:3]
    result = remove_repeats(
        create_df(spark, [(None, text) for text in texts], "doc_id long, text string"),
        8,
    )
    valid_results = [
        sorted(reference_repeat_removal(list(order), 8))
        for order in (texts, texts[::-1])
    ]
    assert (
        sorted(map(tuple, result.select("kept", "removed").collect())) in valid_results
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(input_dir, "documents")
        )
    )
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            texts.items(), reference_repeat_removal(list(texts.values()), 100)
        )
    }
    assert (
        collect_by_doc_id(
            repeated_passages(spark, input_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    texts = {
        row[0]: row[1]
        for row in sorted(EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is None, row[0]))
    }
    result = remove_repeats(create_edge_case_documents(spark))
    assert result.count() == len(EDGE_CASE_DOCUMENTS)
    assert collect_by_doc_id(result, "kept", "removed") == dict(
        zip(texts, reference_repeat_removal(list(texts.values()), 100))
    )
    assert remove_repeats(documents(spark, [])).isEmpty()
