"""Tests for quality metrics against brute force, and for rule cascade ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.frames import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    first_rejection,
    measure_quality,
    order_rules,
    quality_verdicts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference_for_random_and_boundary_texts(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a", "b#", "😀", " ", " ", "\n", "\r", "\u00a0"], k=size))
        for size in range(0, 600, 3)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        f"{half_repeated} {generate_text(1, 3)}",
    ]
    actual = collect_by_doc_id(
        measure_quality(documents(spark, texts), RULES), *METRIC_COLUMNS
    )
    assert actual == dict(enumerate(map(plain_measures, texts)))
    assert [actual[doc_id][-1] for doc_id in range(200, 204)] == [
        True,
        False,
        False,
        True,
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic low-quality examples.
    lines = [generate_text(seed, 12) for seed in range(12)]
    text_by_rule = {
        None: "\n".join([*lines, lines[0]]),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines * 2),
        "symbols": "### ".join(generate_text(1, 80).split()),
        "word_length": " ".join(word * 3 for word in generate_text(1, 80).split()),
        "words_without_letters": " ".join(
            [generate_text(1, 60), *map(str, range(1000, 1040))]
        ),
        "capitals": generate_text(1, 80).upper(),
        "duplicate_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    result = documents(spark, text_by_rule.values()).withColumn(
        "rule", first_rejection(RULES)
    )
    assert collect_by_doc_id(result, "rule") == dict(enumerate(text_by_rule))


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost(spark):
    def make_expensive(text, condition):
        return (F.length(F.sha2(F.repeat(text, 2000), 512)) > 0) & condition

    rules = [
        Rule("never", lambda _, words: F.size(words) < 0),
        Rule("redundant", lambda _, words: F.size(words) < 3),
        Rule("slow", lambda text, words: make_expensive(text, F.size(words) > 100)),
        Rule("cheap", lambda _, words: F.size(words) < 100),
    ]
    ordered = order_rules(
        documents(spark, [generate_text(size, size) for size in range(2, 300)]), rules
    )
    assert [rule.name for rule in ordered if rule.name != "redundant"] == [
        "cheap",
        "slow",
        "never",
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    cascade = [RULES[0], Rule("fails", lambda text, _: F.raise_error(text).isNull())]
    assert drop_low_quality(documents(spark, ["too short"]), cascade).isEmpty()


def test_query_keeps_high_quality_documents_without_python_udfs_or_shuffles(
    spark, medium_dir
):
    result = quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    actual = collect_by_doc_id(result, *METRIC_COLUMNS, "kept")
    assert all(
        actual[row["doc_id"]][:-1] == plain_measures(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    )
    outcome_counts = Counter(
        (row["quality"], *actual[row["doc_id"]][-2:])
        for row in read_table_rows(medium_dir, "labels")
    )
    assert (
        outcome_counts[1, False, False] + outcome_counts[0, False, True]
        <= 0.01 * outcome_counts[1, False, True]
    )
    assert not outcome_counts[0, True, True] + outcome_counts[1, True, True]


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = create_edge_case_documents(spark)
    cascade = order_rules(docs)
    assert collect_by_doc_id(measure_quality(docs, cascade), *METRIC_COLUMNS) == {
        row[0]: plain_measures(row[1]) for row in EDGE_CASE_DOCUMENTS
    }
    filtered_df = drop_low_quality(docs, cascade)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [4, 4, 5, None, -7]
    assert order_rules(documents(spark, [])) == list(RULES)
    assert measure_quality(documents(spark, []), RULES).isEmpty()
