"""The grammar of abuse and the learned scores. The abusive sentences are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm import abuse_grammar as grammar
from vagalake.llm.corpus import read_table
from vagalake.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_toxicity,
    match_clauses,
    score_toxicity,
    toxicity_scores,
    training_labels,
)
from vagalake.llm.words import hash_words

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "clauses", "abuse"),
    [
        ("Nice weather today.", 0, 0),
        ("What an idiot.", 1, 1),
        ("You are an idiot!", 1, 3),
        ("You utter idiot. Idiot!", 2, 4.5 + 1),
        ("You are not an idiot.", 1, 3 * 0.05),
        ("You aren’t an idiot, idiot", 1, 3 * 0.05 + 1),
        ("Thank you. The idiot is a novel.", 1, 1),
        ("Sam said that you are an idiot.", 1, 3 * 0.15),
        ("It reads “Go away. You idiot.” Idiot.", 2, 3 * 0.15 + 1),
        ("I will kill you.", 1, 6),
        ("Je vais te tuer.", 1, 6),
        ("I will never hurt you.", 1, 6 * 0.05),
        ("This will kill the stuck process.", 0, 0),
        ("", 0, 0),
        ("No you idiot", 1, 3),
        ("Kill yourself.", 1, 6),
        ("Don't hurt yourself. Kill them when they hang.", 0, 0),
        ("I told you I will kill you.", 1, 6),
        ('He is 6" tall and you are an idiot, says a 7" doll', 1, 3),
        ('"You idiot', 1, 3),
    ],
)
def test_clause_score_depends_on_context(text, clauses, abuse):
    insults = Lexicon(dict.fromkeys(hash_words(["idiot"]).tolist(), 1.0))
    result = match_clauses(pa.array(['He said "not you', text]), insults)[1].as_py()
    assert (result["clauses"], result["abuse"]) == (clauses, pytest.approx(abuse))


@given(st.lists(st.integers(0, grammar.Symbol.LINE_END), min_size=1, max_size=30))
def test_composed_transducer_matches_sequential_cascade(symbols):
    outputs = list(symbols)
    weights = np.ones(len(symbols))
    for transducer in grammar.TRANSDUCER_CASCADE:
        state = transducer.start
        for pos, symbol in enumerate(outputs):
            state, outputs[pos], weight = transducer.arc(state, symbol)
            weights[pos] *= weight
    composed = grammar.abuse_grammar().run(np.array(symbols))
    assert composed[0].tolist() == outputs and composed[1] == pytest.approx(weights)


def reference_abuse_score(symbols: list[int]) -> float:
    """Compute a line's abuse score, implementing each rule as a lookbehind from the word being weighted."""
    S = grammar.Symbol
    tags = list(symbols)
    total = 0.0

    def follows(
        pos: int,
        cues: set,
        lookback: int,
        stop_tags: set = frozenset(),
        skip_tags: set = frozenset(),
    ) -> int | None:
        for prev_pos in reversed(range(pos)):
            if tags[prev_pos] in cues:
                return prev_pos + 1
            lookback -= tags[prev_pos] not in skip_tags
            if not lookback or tags[prev_pos] in {
                *grammar.BOUNDARY_SYMBOLS,
                *stop_tags,
            }:
                return None

    persons = set(grammar.PERSON_SYMBOLS)
    for pos, symbol in enumerate(symbols):
        prev_tag = tags[pos - 1] if pos else S.LINE_END
        weight = 0.0
        if symbol == S.HARM and follows(
            pos, {S.INTENT}, 4, {S.THREAT, S.COMMAND, "threatened"}
        ):
            tags[pos] = S.THREAT
        elif symbol == S.HARM and prev_tag in {
            *grammar.BOUNDARY_SYMBOLS,
            S.QUOTE,
            S.URGING,
        }:
            tags[pos] = S.COMMAND
        targeted = follows(pos, persons | {"victim", "threatened"}, 4)
        if symbol == S.INSULT:
            weight = (1.5 if prev_tag == S.INTENSIFIER else 1) * (3 if targeted else 1)
        elif tags[pos] == S.THREAT and targeted:
            tags[pos], weight = "threatened", 6
        elif symbol in persons and (
            follows(pos, {S.THREAT}, 2, {"victim", "threatened"})
            or (symbol, prev_tag) == (S.ONESELF, S.COMMAND)
        ):
            tags[pos], weight = "victim", 6
        if follows(pos, {S.NEGATOR}, 3, {S.PERSON}, {S.INTENT, S.THREAT, S.COMMAND}):
            weight *= 0.05
        clause = range(
            max((end for end in range(pos) if symbols[end] == S.CLAUSE_END), default=0),
            pos,
        )
        is_reported_speech = any(
            symbols[i] == S.REPORTER and not follows(i, {S.SPEAKER}, 2) for i in clause
        )
        total += weight * (
            0.15 if is_reported_speech or symbols[:pos].count(S.QUOTE) % 2 else 1
        )
    return total


def test_grammar_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(5000):
        symbols = rng.choices(
            [*range(grammar.Symbol.LINE_END), 1, 3, 4, 5], k=rng.randint(1, 12)
        )
        outputs, weights = grammar.abuse_grammar().run(np.array(symbols))
        assert weights[outputs == grammar.Symbol.ABUSE].sum() == pytest.approx(
            reference_abuse_score(symbols)
        ), symbols


def test_trained_model_drops_explicit_abuse(spark, large_dir):
    model = learn_toxicity(
        read_table(spark, large_dir, "documents"), training_labels(spark, large_dir)
    )
    texts = ["No you idiot", "Kill yourself.", "I told you I will kill you."]
    texts.append('He is 6" tall and you are a stupid idiot')
    assert drop_toxic(documents(spark, texts), model).isEmpty()


def test_large_learned_lexicon_is_not_truncated(spark):
    insults = [f"x{i}" for i in range(120_000)]
    texts = [
        " ".join(random.Random(seed).sample(insults, len(insults))) for seed in range(8)
    ] + ["fine " * 4_000_000]
    model = learn_toxicity(
        documents(spark, texts),
        create_df(
            spark, [(doc_id, int(doc_id < 8)) for doc_id in range(9)], LABELS_SCHEMA
        ),
    )
    assert np.count_nonzero(model.insults.look_up(hash_words(insults))) > 110_000


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    def generate_toxic_text(seed: int) -> str:
        words = [*generate_text(seed, 100).split(), "grubnik", "snarfle", "grubnik"]
        return " ".join(random.Random(seed).sample(words, len(words)))

    duplicate_text = f"{generate_toxic_text(0)} harmless lighthouse keeper"
    texts = [
        *map(generate_toxic_text, range(1, 21)),
        *[duplicate_text] * 40,
        *(generate_text(seed, 100) for seed in range(100, 400)),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = learn_toxicity(documents(spark, texts), labels_df)
    unseen_df = documents(
        spark,
        [
            generate_toxic_text(999),
            f"{generate_text(998, 40)} harmless lighthouse keeper",
        ],
    )
    scores = collect_by_doc_id(score_toxicity(unseen_df, model), "score")
    assert scores[0] >= THRESHOLD and scores[1] < 0.1


def test_predicts_held_out_labels(spark, large_dir):
    results = collect_by_doc_id(
        toxicity_scores(spark, large_dir), "held_out", "predicted", "score"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _, _) in results.items()
    )
    assert all(
        predicted == (score >= 0.7) and 0 <= score <= 1
        for _, predicted, score in results.values()
    )
    labels = read_table_rows(large_dir, "labels")
    confusion_matrix = Counter(
        (row["toxic"], results[row["doc_id"]][1])
        for row in labels
        if results[row["doc_id"]][0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    model = learn_toxicity(
        docs_df,
        create_df(
            spark,
            [(1, 0), (2, None), (None, 1), (4, 0), (8, 0), (8, 1), (77, 1)],
            LABELS_SCHEMA,
        ),
    )
    scores = collect_by_doc_id(score_toxicity(docs_df, model), "score")
    assert len(set(scores.values())) == 1 and scores[1] < THRESHOLD
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_falls_back_to_seed_lexicon_without_training_data(spark):
    empty_df = documents(spark, [])
    model = learn_toxicity(empty_df, create_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).isEmpty()
    assert list(
        collect_by_doc_id(
            drop_toxic(
                documents(spark, ["You are a moron.", "You are no moron."]), model
            ),
            "text",
        )
    ) == [1]
