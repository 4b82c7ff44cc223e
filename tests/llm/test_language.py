"""Tests for rank-order language identification against a reference implementation and held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    measure_peak_memory,
    read_table_rows,
)
from vagalake.llm.language import (
    count_ngrams,
    identify_languages,
    language_predictions,
    fit_language_profiles,
)


def reference_ngram_counts(text: str) -> Counter:
    words = [
        f" {word} "
        for word in "".join(char if char.isalpha() else " " for char in text)
        .lower()
        .split()
    ]
    ngrams = (
        word[i : i + size]
        for word in words
        for size in (1, 2, 3)
        for i in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def reference_profile(text: str, size: int) -> list[str]:
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@given(st.text("abÉ 1.日𐐀"), st.sampled_from([1, 2, 5, 1000]))
def test_ngram_counts_are_independent_of_chunk_size(text, chunk_size):
    def decode_ngram(ngram: int) -> str:
        return "".join(
            chr(code) for shift in (42, 21, 0) if (code := ngram >> shift & 2**21 - 1)
        )

    ngrams, counts = count_ngrams(text, chunk_size)
    assert dict(
        zip(map(decode_ngram, ngrams.tolist()), counts.tolist())
    ) == reference_ngram_counts(text)


def test_count_ngrams_uses_bounded_memory_on_long_text():
    text = "ab cde " * 2_000_000
    assert measure_peak_memory(lambda: count_ngrams(text)) < 5 * len(text)


def test_out_of_place_distances_and_ties(spark):
    english = "the cat and the other cats sat there"
    training_texts = {
        "en": english,
        "zz": english,
        "de": "die katze und der hund sind nicht hier",
    }
    profiles = fit_language_profiles(
        create_df(spark, training_texts.items(), "lang string, text string"), size=20
    )
    texts = ["The hat, then.", "Sie sind die Hunde", "x"]

    def reference_score(text: str, language: str) -> float:
        language_profile = reference_profile(training_texts[language], 20)
        doc_profile = reference_profile(text, 20)
        return (
            1
            - sum(
                (
                    abs(language_profile.index(ngram) - rank)
                    if ngram in language_profile
                    else 20
                )
                for rank, ngram in enumerate(doc_profile)
            )
            / len(doc_profile)
            / 20
        )

    expected = [
        (language, pytest.approx(reference_score(text, language)))
        for text, language in zip(texts, ["en", "de", "de"])
    ]
    assert collect_by_doc_id(
        identify_languages(documents(spark, texts), profiles), "lang_pred", "score"
    ) == dict(enumerate(expected))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    actual = collect_by_doc_id(
        language_predictions(spark, medium_dir), "held_out", "lang_pred"
    )
    held_out = [
        row
        for row in read_table_rows(medium_dir, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert sum(is_held_out for is_held_out, _ in actual.values()) == len(held_out)
    assert sum(
        actual[row["doc_id"]] == (True, row["lang"]) for row in held_out
    ) >= 0.98 * len(held_out)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    result = identify_languages(docs, fit_language_profiles(docs))
    actual = collect_by_doc_id(result, "lang_pred", "score")
    assert result.count() == len(EDGE_CASE_DOCUMENTS)
    assert actual[1] == actual[2] == actual[3] == ("und", 0.0)
    assert (actual[-7][0], actual[8][0]) == ("de", "fr")


def test_empty_training_table_yields_undetermined_language(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["words"]), profiles), "lang_pred"
    ) == {0: "und"}
