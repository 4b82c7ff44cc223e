"""Tests for latent retrieval and match verification, using synthetic benchmark items injected into synthetic texts."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.frames import create_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm import latent, workers
from vagalake.llm.corpus import read_table
from vagalake.llm.decontamination import (
    BenchmarkIndex,
    MatchThresholds,
    benchmark_leaks,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
)
from vagalake.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    fit_latent_space,
    randomised_svd,
    hashes_to_term_ids,
)
from vagalake.llm.words import hash_words

BENCHMARK_SCHEMA = "item_id long, text string"


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=12)
)
def test_lcs_length_matches_reference(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, column in np.ndindex(len(left), len(right)):
        matched = table[row, column] + (left[row] == right[column])
        table[row + 1, column + 1] = max(
            matched, table[row, column + 1], table[row + 1, column]
        )
    assert common_subsequence_length(left, right) == table[-1, -1]


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(200, 4)) * [9, 7, 5, 3] @ rng.normal(size=(4, PASSAGE_WORDS))
    )
    dense += rng.normal(scale=0.1, size=dense.shape)
    matrix_df = create_df(
        spark,
        [(list(range(PASSAGE_WORDS)), row) for row in dense.tolist()],
        "terms array<int>, values array<float>",
    )
    values, vectors = randomised_svd(matrix_df.repartition(2), rank=4, iterations=1)
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert values == pytest.approx(exact_values[:4], rel=1e-3)
    assert np.abs(exact_vectors[:4] @ vectors[:PASSAGE_WORDS]) == pytest.approx(
        np.eye(4), abs=0.01
    )


def test_fit_reuses_shared_half_passages_and_matches_dense_products(monkeypatch):
    monkeypatch.setattr(workers, "BLOCK_BYTES", 500)
    monkeypatch.setattr(latent, "PRODUCT_HALVES", 20)
    texts = pa.array(
        [
            "",
            *(
                generate_text(seed, num_words)
                for seed, num_words in enumerate([400, 1, 16, 32, 33, 500, 48])
            ),
            "...",
        ]
    )
    rng = np.random.default_rng(0)
    passages = Passages(texts)
    weights = rng.uniform(0.1, 1, len(texts))
    idf = np.float32([*rng.uniform(1, 9, latent.NUM_TERMS), 0])
    vectors = rng.standard_normal((len(idf), 5), np.float32)
    dense = np.array(
        [np.bincount(terms, minlength=len(idf)) * idf for terms in passages.terms]
    )
    dense *= (weights[passages.text] / np.linalg.norm(dense, axis=1))[:, None]
    product = dense @ vectors

    batch = pa.record_batch(
        {"halves": latent._pack_half_passages(texts), "weight": weights}
    )
    blocks = list(latent._iter_tfidf_rows(idf, batch))
    assert (
        len(blocks) > 1
        and sum(block.terms.size for block in blocks) < 0.6 * passages.terms.size
    )
    np.testing.assert_allclose(
        latent._multiply_transpose(vectors, blocks), dense.T @ product, atol=1e-4
    )
    np.testing.assert_allclose(
        latent._gram_matrix(vectors, blocks), product.T @ product, atol=1e-4
    )


def test_fit_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = create_df(
        spark, [(i, generate_text(i, 40)) for i in range(5)], BENCHMARK_SCHEMA
    )
    fit_latent_space(
        texts_df.mapInArrow(count_rows, BENCHMARK_SCHEMA), texts_df, rank=2
    )
    assert rows_read.value == 5


@pytest.fixture(scope="module")
def space(spark, large_dir):
    return fit_latent_space(
        *(read_table(spark, large_dir, name) for name in ("documents", "benchmark"))
    )


def test_retrieval_recalls_paraphrases_found_by_brute_force(space, large_dir):
    items = read_table_rows(large_dir, "benchmark")
    index = BenchmarkIndex(
        pa.Table.from_pylist([item | {"answer": ""} for item in items]),
        space,
        MatchThresholds(),
    )
    rng = random.Random(3)
    filler = " ".join(
        row["text"] for row in read_table_rows(large_dir, "documents")[:200]
    ).split()

    def paraphrase(text: str, edit_rate: float) -> str:
        words = [
            rng.choice(filler) if rng.random() < edit_rate else word
            for word in text.split()
        ]
        return " ".join(
            [
                *rng.sample(filler, rng.randrange(10, 40)),
                *words,
                *rng.sample(filler, 20),
            ]
        )

    texts = [
        paraphrase(item["text"], edit_rate)
        for item in items
        for edit_rate in (0, 0.15, 0.3, 1)
    ]
    word_hashes = [hash_words([text]).tolist() for text in texts]
    expected = np.array(
        [
            any(index.verify(item, hashes) for item in range(len(items)))
            for hashes in word_hashes
        ]
    )
    retrieved = (
        index.best_matches(pa.array(texts)).is_valid().to_numpy(zero_copy_only=False)
    )
    assert retrieved[0::4].all() and not retrieved[3::4].any()
    assert expected.sum() > 2.5 * len(items) and retrieved[expected].mean() >= 0.95


@pytest.mark.parametrize("share", [0.5, 0.55, 0.6])
def test_retrieval_recalls_heavy_paraphrases_with_intact_answer(
    space, large_dir, share
):
    items = read_table_rows(large_dir, "benchmark")
    index = BenchmarkIndex(
        pa.Table.from_pylist([item | {"answer": ""} for item in items]),
        space,
        MatchThresholds(),
    )
    rng = random.Random(4)
    filler = " ".join(
        row["text"] for row in read_table_rows(large_dir, "documents")[:200]
    ).split()

    # Generate synthetic paraphrases by random word substitution.
    def paraphrase(words: list[str]) -> str:
        question = [
            rng.choice(filler) if rng.random() < share else word for word in words[:-4]
        ]
        prefix = rng.sample(filler, rng.randrange(10, 40))
        suffix = rng.sample(filler, 20)
        return " ".join([*prefix, *question, *words[-4:], *suffix])

    texts = [paraphrase(item["text"].split()) for item in items]
    verified = np.array(
        [
            bool(index.verify(item, hash_words([text]).tolist()))
            for item, text in enumerate(texts)
        ]
    )
    retrieved = (
        index.best_matches(pa.array(texts)).is_valid().to_numpy(zero_copy_only=False)
    )
    assert verified.mean() > 0.5 and retrieved[verified].mean() >= 0.99


def test_large_benchmark_has_high_recall_with_few_candidates(spark, large_dir):
    # The items and paraphrases are synthetic, sampled from the corpus word distribution.
    texts = [row["text"] for row in read_table_rows(large_dir, "documents")[:1000]]
    rng = random.Random(5)
    filler = " ".join(texts).split()
    items = [
        (item_id, " ".join(rng.choices(filler, k=50))) for item_id in range(10_000)
    ]
    space = fit_latent_space(
        read_table(spark, large_dir, "documents"),
        create_df(spark, items, BENCHMARK_SCHEMA),
    )
    table = pa.Table.from_pylist(
        [{"item_id": item_id, "text": text, "answer": ""} for item_id, text in items]
    )
    index = BenchmarkIndex(table, space, MatchThresholds())
    corpus = Passages(pa.array(texts[:120]))
    num_comparisons = sum(
        len(passage_ids) for passage_ids, _ in index.index.pairs(corpus)
    )
    assert num_comparisons < 0.01 * len(corpus.text) * len(index.item_of)
    assert len(index.candidates(corpus)) < 0.2 * len(corpus.text)

    def paraphrase(words: list[str], edit_rate: float) -> str:
        question = [
            rng.choice(filler) if rng.random() < edit_rate else word
            for word in words[:-4]
        ]
        return " ".join(
            [
                *rng.choices(filler, k=rng.randrange(10, 40)),
                *question,
                *words[-4:],
                *filler[:20],
            ]
        )

    paraphrases = [
        paraphrase(text.split(), item_id % 7 / 10) for item_id, text in items[:1400]
    ]
    verified = np.array(
        [
            bool(index.verify(item, hash_words([text]).tolist()))
            for item, text in enumerate(paraphrases)
        ]
    )
    retrieved = (
        index.best_matches(pa.array(paraphrases))
        .is_valid()
        .to_numpy(zero_copy_only=False)
    )
    assert (
        verified.mean() > 0.8
        and retrieved[0::7].all()
        and retrieved[verified].mean() >= 0.97
    )


def test_fit_uses_every_document_in_large_corpus(spark):
    # Each synthetic text repeats one unique word for a thousand passages.
    rare_words = [f"rare{i}" for i in range(60)]
    docs = documents(spark, [f"{word} " * 16_000 for word in rare_words])
    space = fit_latent_space(
        docs,
        create_df(
            spark, [(i, generate_text(2, 32)) for i in range(500)], BENCHMARK_SCHEMA
        ),
    )
    assert (
        np.abs(space.project(Passages(pa.array(rare_words)))).max(axis=1).min() > 0.01
    )


def test_index_matches_exhaustive_passage_comparison(space, large_dir):
    # Items and texts are synthetic; the texts copy an item but replace its rarest words.
    filler, rng = " ".join(
        row["text"] for row in read_table_rows(large_dir, "documents")[:300]
    ).split(), random.Random(6)
    filler = [
        word for word in filler if word.isalpha() and len(hash_words([word])) == 1
    ]
    items = [
        rng.choices(filler, k=rng.choice([5, 20, 32, 50, 120])) for _ in range(1500)
    ]
    table = pa.Table.from_pylist(
        [
            {"item_id": i, "text": " ".join(item), "answer": ""}
            for i, item in enumerate(items)
        ]
    )
    index = BenchmarkIndex(table, space, MatchThresholds())

    def replace_rarest_words(words: list[str]) -> str:
        rarest = np.argsort(-space.idf[hashes_to_term_ids(hash_words(words))])[
            : len(words) // 3
        ]
        edited = [
            rng.choice(filler) if i in rarest else word for i, word in enumerate(words)
        ]
        return " ".join(
            [
                *rng.choices(filler, k=rng.randrange(40)),
                *edited,
                *rng.choices(filler, k=9),
            ]
        )

    texts = pa.array(
        [
            "",
            *map(replace_rarest_words, items[:60]),
            *(" ".join(item[3:27]) for item in items[60:80]),
        ]
    )
    indexed_matches = index.best_matches(texts)
    all_pairs = np.indices((len(Passages(texts).text), len(index.item_of))).reshape(
        2, -1
    )
    index.index = SimpleNamespace(pairs=lambda passages: [all_pairs])
    assert (
        indexed_matches.to_pylist() == index.best_matches(texts).to_pylist()
        and indexed_matches.null_count < 40
    )


def test_short_item_requires_verbatim_match(spark):
    texts = [
        "What a week it is for the markets: venture capital fell in most of Europe, France included.",
        "Tell me, what is the capital of France, and why? Paris.",
        "Quiz night!",
    ]
    items_df = create_df(
        spark, [(1, "What is the capital of France?"), (2, "Quiz")], BENCHMARK_SCHEMA
    )
    assert collect_by_doc_id(
        find_leaks(documents(spark, texts), items_df), "item_id"
    ) == {0: None, 1: 1, 2: 2}


def test_heavy_paraphrase_requires_answer_regardless_of_block_size(spark):
    question = generate_text(1, 64).split()
    half_match = " ".join(question[:32] + generate_text(2, 32).split())
    items = [
        (7, " ".join(question), "forty two"),
        (8, generate_text(3, 20), None),
        (9, generate_text(3, 20), None),
    ]
    texts = [
        f"{generate_text(4, 48)} {half_match} Forty-two!",
        f"{generate_text(4, 48)} {half_match} forty three",
        generate_text(3, 20).upper(),
        generate_text(5, 500),
    ]
    interleaved = " ".join(
        f"{word} {filler}"
        for word, filler in zip(question[::2], generate_text(2, 32).split())
    )
    texts += [
        f"{generate_text(4, 48)} {interleaved} {answer}"
        for answer in ("Forty-two!", "forty three")
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, items, f"{BENCHMARK_SCHEMA}, answer string"),
        block_bytes=400,
    )
    assert collect_by_doc_id(leaks_df, "contaminated", "item_id", "answer_found") == {
        0: (True, 7, True),
        1: (True, 7, False),
        2: (True, 9, True),
        3: (False, None, None),
        4: (True, 7, True),
        5: (False, None, None),
    }


def test_flags_long_excerpts_regardless_of_item_coverage(spark):
    short_item = generate_text(1, 59).split()
    long_item = generate_text(2, 400).split()
    edited = [word if i % 8 else "other" for i, word in enumerate(long_item[100:160])]
    excerpts = [
        short_item[:29],
        long_item[:200],
        edited,
        *(long_item[start : start + 24] for start in range(0, 377, 13)),
    ]
    negatives = [long_item[50:62], long_item[100:160][::-1], long_item[::4]]
    texts = [
        " ".join([generate_text(10 + i, 20 + i), *part, generate_text(99 + i, 40)])
        for i, part in enumerate(excerpts + negatives)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(
            spark,
            [(1, " ".join(short_item)), (2, " ".join(long_item))],
            BENCHMARK_SCHEMA,
        ),
    )
    assert collect_by_doc_id(leaks_df, "contaminated") == {
        i: i < len(excerpts) for i in range(len(texts))
    }


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_table_rows(medium_dir, "documents")
    }
    assert (
        collect_by_doc_id(benchmark_leaks(spark, medium_dir), "contaminated")
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    last_words = " ".join(generate_text(7, 60_000).split()[-20:])
    items = [
        (1, None),
        (2, "..."),
        (None, generate_text(4, 30)),
        (3, last_words),
        (3, last_words),
    ]
    docs = create_edge_case_documents(spark)
    clean_df = drop_leaks(docs, create_df(spark, items, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1, 2, 3, None, 8, 9]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "some words")]), (["some words"], []), (["a"], [(1, "?")])],
)
def test_finds_no_leaks_for_empty_tables_or_items_without_words(spark, texts, items):
    assert collect_by_doc_id(
        find_leaks(documents(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)),
        "contaminated",
    ) == dict.fromkeys(range(len(texts)), False)
