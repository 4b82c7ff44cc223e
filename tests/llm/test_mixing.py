"""Tests for data mixing to target weights, using synthetic lowercase, uppercase and mixed-case documents."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.frames import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.domains import fit_domain_classifier, symmetric_inverse
from vagalake.llm.mixing import (
    TARGETS,
    TOLERANCE,
    MixTargets,
    sample_mixture,
    fit_mixture,
    mixture_rates,
    profile_documents,
    assign_sampling_rates,
)

LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return (documents, domain classifier, profiles). Two thirds of the documents come from one source."""

    def build_text(doc_id: int) -> str:
        words = generate_text(doc_id, 40 + doc_id % 50).split()
        num_uppercase = [0, 0, 0, len(words) // 2, len(words)][doc_id % 5]
        return " ".join(
            [*map(str.upper, words[:num_uppercase]), *words[num_uppercase:]]
        )

    docs = create_df(
        spark,
        [
            (n, build_text(n), None, "rare" if n % 3 == 0 else "hot", None)
            for n in range(600)
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = [(n, "loud" if n % 5 == 4 or n % 10 == 3 else "quiet") for n in range(200)]
    classifier = fit_domain_classifier(docs, create_df(spark, labels, LABELS_SCHEMA))
    return docs, classifier, profile_documents(docs, classifier)


def expected_token_shares(profiles, mixture) -> dict[str, float]:
    """Return the expected sampled tokens per domain and source, as a fraction of all input tokens."""
    rates_pdf = assign_sampling_rates(profiles, mixture).toPandas()
    assert rates_pdf.rate.between(0, mixture.max_rate).all()
    weights = rates_pdf.rate * rates_pdf.tokens / rates_pdf.tokens.sum()
    return dict(
        zip(mixture.classifier.domains, weights @ np.stack(rates_pdf.posteriors))
    ) | dict(weights.groupby(rates_pdf.source).sum())


def test_unlabelled_documents_get_soft_memberships(corpus):
    uppercase_posteriors = {
        row.doc_id: row.posteriors[0] for row in corpus[2].collect()
    }
    means = [
        np.mean(
            [uppercase_posteriors[doc_id] for doc_id in range(200 + offset, 600, 5)]
        )
        for offset in (0, 3, 4)
    ]
    assert means == pytest.approx([0, 0.5, 1], abs=0.2)


def test_expected_tokens_meet_targets_and_sample_matches_rates(corpus):
    docs, classifier, profiles = corpus
    targets = MixTargets(
        {"loud": 3, "quiet": 1, "absent": 9},
        {"hot": 1, "rare": 1},
        token_share=1,
        max_rate=4,
    )
    mixture = fit_mixture(profiles, classifier, targets)
    target_shares = {"loud": 0.75, "quiet": 0.25, "hot": 0.5, "rare": 0.5}
    assert mixture.targets_met and expected_token_shares(
        profiles, mixture
    ) == pytest.approx(target_shares, abs=0.002)

    rate_rows = assign_sampling_rates(profiles, mixture).collect()
    assert all(abs(row.copies - row.rate) < 1 for row in rate_rows)
    assert Counter(
        row.doc_id for row in sample_mixture(docs, mixture).collect()
    ) == Counter({row.doc_id: row.copies for row in rate_rows})


def test_rows_with_null_ids_are_sampled_independently(corpus):
    docs = corpus[0].selectExpr("CAST(NULL AS long) AS doc_id", "text", "source")
    classifier = corpus[1]
    profiles = profile_documents(docs, classifier)
    mixture = fit_mixture(
        profiles, classifier, MixTargets({}, source_exponent=1, token_share=0.5)
    )
    sample_count = sample_mixture(docs, mixture).count()
    assert sample_count == pytest.approx(300, abs=40)
    assert sample_count == sum(
        row.copies for row in assign_sampling_rates(profiles, mixture).collect()
    )


def test_infeasible_target_is_capped_at_max_rate_and_reports_shortfall(corpus, caplog):
    _, classifier, profiles = corpus
    mixture = fit_mixture(
        profiles, classifier, MixTargets({}, {"rare": 1}, token_share=0.5)
    )
    shares = expected_token_shares(profiles, mixture)
    assert (shares["rare"], shares["hot"]) == pytest.approx((1 / 3, 0), abs=0.01)
    assert not mixture.targets_met and mixture.source_error == pytest.approx(
        1 / 3, abs=0.02
    )
    assert "miss a domain's target" in caplog.text


@pytest.fixture(scope="module")
def long_tail(spark, corpus):
    """Return profiles where two large sources have 30 and 20 times the sqrt(size) weight of each small source."""
    sources = (
        ["hot"] * 900 + ["warm"] * 400 + [None] + [f"site{i}" for i in range(1199)]
    )
    docs = create_df(
        spark,
        [
            (n, generate_text(n, 10), None, source, None)
            for n, source in enumerate(sources)
        ],
        DOCUMENTS_SCHEMA,
    )
    return profile_documents(docs, corpus[1])


def test_long_tail_sources_get_their_combined_weight(corpus, long_tail):
    # A single-document source has a fixed domain mix, so use the domain targets implied by the source weights.
    profiles_pdf = long_tail.toPandas()
    classifier = corpus[1]
    implied_targets = profiles_pdf.source.map(
        {"hot": 30 / 900, "warm": 20 / 400}
    ).fillna(1) @ np.stack(profiles_pdf.posteriors)
    mixture = fit_mixture(
        long_tail,
        classifier,
        MixTargets(dict(zip(classifier.domains, implied_targets)), token_share=0.25),
    )
    shares = expected_token_shares(long_tail.fillna("unknown"), mixture)
    tail_share = sum(
        shares[source]
        for source in {*profiles_pdf.source.fillna("unknown")} - {"hot", "warm"}
    )
    assert mixture.sources.count() == 1202
    assert (shares["hot"], shares["warm"], tail_share) == pytest.approx(
        (0.006, 0.004, 0.24), abs=0.0005
    )


def test_rates_for_conflicting_targets_match_gradient_descent_with_full_gram_matrix(
    corpus, long_tail
):
    mixture = fit_mixture(long_tail, corpus[1], MixTargets({}, token_share=0.25))
    rates_pdf = assign_sampling_rates(long_tail, mixture).toPandas()
    memberships = np.c_[
        np.stack(rates_pdf.posteriors),
        np.eye(1202)[rates_pdf.source.fillna("").factorize()[0]],
    ]
    available_tokens = 10 * memberships.sum(axis=0)
    target_tokens = (
        0.25
        * np.r_[
            available_tokens[:2],
            25_000
            * np.sqrt(available_tokens[2:])
            / np.sqrt(available_tokens[2:]).sum(),
        ]
    )
    weight_matrix = symmetric_inverse(
        10 * memberships.T @ memberships + np.diag(TOLERANCE * available_tokens + 1)
    )
    rates = prev_rates = np.full(len(rates_pdf), 0.25)
    for step in range(len(mixture.steps)):
        lookahead = rates + step / (step + 3) * (rates - prev_rates)
        rates, prev_rates = (
            lookahead
            - memberships
            @ (weight_matrix @ (10 * lookahead @ memberships - target_tokens))
        ).clip(0, 1), rates
    assert len(mixture.steps) > 2 and rates_pdf.rate.to_numpy() == pytest.approx(
        rates, abs=1e-6
    )


@pytest.mark.parametrize("domains", [{}, {"loud": 0.48, "quiet": 0.52}])
def test_meets_per_source_targets_with_thousands_of_sources(
    spark, corpus, as_if_large, domains
):
    # Each source has under 0.1% of the budget. Four times the tokens gives twice the weight, and so half the rate.
    sources = [None, "", *(f"site{i}" for i in range(3998))]
    rows = [
        (
            2 * n + i,
            convert_case(generate_text(n, 160 if n % 2 else 40)),
            None,
            source,
            None,
        )
        for n, source in enumerate(sources)
        for i, convert_case in enumerate((str.lower, str.upper))
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    classifier = (
        corpus[1]
        if domains
        else fit_domain_classifier(docs, create_df(spark, [], LABELS_SCHEMA))
    )
    profiles = profile_documents(docs, classifier)
    mixture = fit_mixture(profiles, classifier, MixTargets(domains))
    rates_pdf = assign_sampling_rates(profiles, mixture).toPandas()
    assert rates_pdf.rate.groupby(
        rates_pdf.doc_id // 2
    ).mean().to_numpy() == pytest.approx([5 / 6, 5 / 12] * 2000, abs=0.002)
    shares = np.average(
        np.stack(rates_pdf.posteriors),
        axis=0,
        weights=rates_pdf.rate * rates_pdf.tokens,
    )
    assert dict(zip(classifier.domains, shares)) == pytest.approx(domains, abs=0.002)
    sampled_rows = sample_mixture(docs, mixture).select("doc_id").collect()
    assert sorted(row.doc_id for row in sampled_rows) == sorted(
        rates_pdf.doc_id[rates_pdf.copies > 0]
    )


def test_query_meets_targets_and_classifies_unlabelled_documents(spark, medium_dir):
    rates_pdf = mixture_rates(spark, medium_dir).toPandas().set_index("doc_id")
    weights = rates_pdf.rate * rates_pdf.tokens
    assert weights.sum() == pytest.approx(
        TARGETS.token_share * rates_pdf.tokens.sum(), rel=0.01
    )
    assert {
        name: weights @ rates_pdf[f"p_{name}"] / weights.sum()
        for name in TARGETS.domains
    } == pytest.approx(TARGETS.domains, abs=0.005)

    labelled_ids = {row["doc_id"] for row in read_table_rows(medium_dir, "labels")}
    unlabelled_rows = [
        row
        for row in read_table_rows(medium_dir, "documents")
        if row["doc_id"] not in labelled_ids
    ]
    assert (
        np.mean(
            [
                rates_pdf.loc[
                    row["doc_id"], [f"p_{row['lang']}", "p_low_quality"]
                ].sum()
                for row in unlabelled_rows
            ]
        )
        > 0.95
    )


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    classifier = fit_domain_classifier(
        docs,
        create_df(
            spark,
            [(1, "a"), (4, "a"), (4, "b"), (9, "a"), (None, "c"), (8, None)],
            LABELS_SCHEMA,
        ),
    )
    profiles = profile_documents(docs, classifier)
    assert classifier.domains == ["a", "b"]
    assert sorted(row.tokens for row in profiles.collect()) == sorted(
        len((row[1] or "").encode().split()) for row in EDGE_CASE_DOCUMENTS
    )
    sampled_df = sample_mixture(
        docs,
        fit_mixture(
            profiles, classifier, MixTargets({}, source_exponent=1, token_share=1)
        ),
    )
    assert sampled_df.columns == docs.columns and sampled_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_ignores_domain_targets_without_labels(spark, texts):
    docs = documents(spark, texts)
    classifier = fit_domain_classifier(docs, create_df(spark, [], LABELS_SCHEMA))
    profiles = profile_documents(docs, classifier)
    assert [
        row.rate
        for row in assign_sampling_rates(
            profiles, fit_mixture(profiles, classifier, TARGETS)
        ).collect()
    ] == [0.5] * len(texts)


def test_symmetric_inverse_handles_large_matrix_after_fork():
    script = (
        "import subprocess, numpy as np; from vagalake.llm.domains import symmetric_inverse;"
        "subprocess.run('true', preexec_fn=int); matrix = np.eye(513) + 0.1;"
        "assert np.allclose(symmetric_inverse(matrix) @ matrix, np.eye(513))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        timeout=60,
        check=True,
    )
