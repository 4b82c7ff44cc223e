"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

Two components are trained on labelled documents: a language-independent lexicon of insult words and stems, and a
logistic regression that maps a document's matched clause scores to the probability that it is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.abuse_grammar import (
    CUE_WORDS,
    PUNCTUATION,
    SEED_INSULTS,
    Symbol,
    abuse_grammar,
)
from vagalake.llm.corpus import in_fold, sample_labelled_documents, read_table
from vagalake.llm.words import Words, hash_words, run_starts
from vagalake.llm.workers import (
    Batches,
    map_batches,
    per_text,
    text_blocks,
    sanitize_text,
)
from vagalake.session import ScratchSpace

THRESHOLD = 0.7
HELD_OUT_FOLD = (1, 3)
MAX_LABELLED = 20_000
STEM_LENGTHS = (5, 7)
# Fraction of an insult's occurrences that are in toxic documents, and the prior log-odds that a term is an insult.
INSULT_PRECISION = 0.9
SEED_LOG_ODDS, OTHER_LOG_ODDS = 4.0, -7.0
# Prior logistic regression coefficients: the intercept, then the weights for total abuse and abuse density.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 1.0)
PRIOR_STRENGTH = 0.5
NEWTON_STEPS = 50
DENSITY_SMOOTHING_WORDS = 50
CONTEXT_BITS = 64
FILTER_SLOTS = 2**18
MATCH_SCHEMA = "words long, clauses long, abuse double"


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of two thirds of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_toxicity(
        docs, learn_toxicity(docs, training_labels(spark, source_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*HELD_OUT_FOLD).alias("held_out"),
        "score",
        predicted,
        "clauses",
        "abuse",
    )


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the labels in the training split. The rest are held out for evaluation."""
    return read_table(spark, source_dir, "labels").filter(~in_fold(*HELD_OUT_FOLD))


class Lexicon:
    """Lookup table keyed by word or stem hash. Unknown terms map to 0."""

    def __init__(self, values: Mapping[int, float]) -> None:
        self.terms = np.array(sorted(values), np.int64)
        self.values = np.array([values[term] for term in self.terms.tolist()])
        self.may_hold = np.zeros(FILTER_SLOTS, bool)
        self.may_hold[self.terms & (FILTER_SLOTS - 1)] = True

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self.may_hold.take(terms & (FILTER_SLOTS - 1)))
        positions = np.searchsorted(self.terms, terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        values = np.zeros(len(terms), self.values.dtype)
        values[candidates] = self.values[positions] * (
            self.terms[positions] == terms[candidates]
        )
        return values


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights in [0, 1] and logistic regression coefficients."""

    insults: Lexicon
    link: np.ndarray

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct column of each text's ``words`` and matched ``clauses`` counts, ``abuse`` and ``score``."""

        def score_texts(texts: pa.Array) -> pa.Array:
            words, clauses, abuse = match_clauses(texts, self.insults).flatten()
            score = _logistic(_features(words.to_numpy(), abuse.to_numpy()) @ self.link)
            return pa.StructArray.from_arrays(
                [words, clauses, abuse, score], ["words", "clauses", "abuse", "score"]
            )

        return per_text(
            spark, score_texts, f"{MATCH_SCHEMA}, score double", sanitize_text()
        )


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit the lexicon and coefficients on at most ``max_labelled`` documents found in ``labels`` (doc_id, toxic).

    The lexicon keeps every term that is more likely than not to be an insult. Learned terms come from the toxic
    documents in the sample, so ``max_labelled`` also bounds the size of the lexicon sent to the executors.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. If either class is missing, the
    model falls back to the seed lexicon and the prior coefficients.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_labelled)
    seeds = dict.fromkeys(hash_words([SEED_INSULTS]).tolist(), 1.0)
    with ScratchSpace() as scratch:
        sample = scratch.store(
            sample.select(sanitize_text(), F.col("toxic").cast("boolean")), "labelled"
        )
        sizes = dict(
            sample.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
        )
        if len(sizes) < 2:
            return ToxicityModel(Lexicon(seeds), np.array(PRIOR_COEFFICIENTS))
        insults = Lexicon(
            seeds
            | _learn_insult_weights(
                sample, list(seeds), sizes[True] / sum(sizes.values())
            )
        )
        matches = per_text(
            docs.sparkSession,
            partial(match_clauses, insults=insults),
            MATCH_SCHEMA,
            F.col("text"),
        )
        table = (
            sample.select("toxic", matches.alias("matches"))
            .select("toxic", "matches.*")
            .toArrow()
        )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = _features(table["words"].to_numpy(), table["abuse"].to_numpy())
    return ToxicityModel(
        insults, _fit_logistic_regression(features, table["toxic"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``words``, ``clauses``, ``abuse`` and ``score`` for each input row, without a shuffle.

    Texts are never truncated. A null or empty text scores the same as a text with no matches. Identical texts get
    identical scores, ids pass through unchanged, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", model.verdict(docs.sparkSession).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold. Each row is scored on its text alone, regardless of duplicates."""
    return docs.filter(model.verdict(docs.sparkSession)["score"] < threshold)


def match_clauses(texts: pa.Array, insults: Lexicon) -> pa.StructArray:
    """Run the grammar over each text and return its word count, matched clause count and total clause score."""
    words = Words(texts)
    symbols = _punctuation(words.data)
    cues = Lexicon(
        {
            term: symbol
            for symbol, cue in CUE_WORDS.items()
            for term in hash_words([cue]).tolist()
        }
    )
    classes = cues.look_up(words.hashes)
    insult_weights = np.zeros(len(words.starts))
    for word_idx, terms in _extract_terms(words):
        insult_weights[word_idx] = np.maximum(
            insult_weights[word_idx], insults.look_up(terms)
        )
    symbols[words.starts] = np.where(
        (classes == Symbol.WORD) & (insult_weights > 0), Symbol.INSULT, classes
    )
    positions = np.flatnonzero(symbols >= 0)
    symbols = symbols[positions]

    # Skip lines with no insult or harm verb: they have no weighted path, and the state resets on every line.
    line_lengths = np.diff(np.flatnonzero(symbols == Symbol.LINE_END), prepend=-1)
    triggers = (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
    line_has_trigger = np.repeat(
        np.logical_or.reduceat(triggers, np.cumsum(line_lengths) - line_lengths),
        line_lengths,
    )
    positions = positions[line_has_trigger]
    symbols = symbols[line_has_trigger]
    balanced_mask = _balanced_quote_mask(symbols, positions, words.data)
    positions = positions[balanced_mask]
    symbols = symbols[balanced_mask]
    outputs, weights = abuse_grammar().run(symbols)
    is_insult = symbols == Symbol.INSULT
    weights[is_insult] *= insult_weights[
        np.searchsorted(words.starts, positions[is_insult])
    ]

    matched = np.flatnonzero(outputs == Symbol.ABUSE)
    clause_starts = run_starts(np.cumsum(symbols >= Symbol.CLAUSE_END)[matched])
    clause_scores = np.add.reduceat(weights[matched], clause_starts)
    text_idx = (
        np.searchsorted(words.offsets, positions[matched[clause_starts]], "right") - 1
    )
    clauses = np.bincount(text_idx, None, len(texts))
    abuse = np.bincount(text_idx, clause_scores, len(texts))
    return pa.StructArray.from_arrays(
        [words.per_text, clauses, abuse.astype(float)], ["words", "clauses", "abuse"]
    )


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Return the symbol of the punctuation mark starting at each byte, or -1 if there is none."""
    symbols = np.full(len(data), -1, np.int8)
    for symbol, marks in PUNCTUATION.items():
        for first, *rest in map(str.encode, marks):
            positions = np.flatnonzero(data == first)
            for offset, byte in enumerate(rest, 1):
                positions = positions[data[positions + offset] == byte]
            symbols[positions] = symbol
    return symbols


def _balanced_quote_mask(
    symbols: np.ndarray, positions: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps all symbols except quotation marks that are unpaired on their line.

    A mark directly after a letter or digit, such as an inch mark, is never treated as an opening quote.
    """
    keep = symbols != Symbol.QUOTE
    lines = np.cumsum(symbols == Symbol.LINE_END)
    open_idx = None
    for idx in np.flatnonzero(~keep).tolist():
        if open_idx is not None and lines[open_idx] == lines[idx]:
            keep[[open_idx, idx]], open_idx = True, None
        else:
            open_idx = (
                None
                if data[positions[idx] - 1 : positions[idx]].tobytes().isalnum()
                else idx
            )
    return keep


def _extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, term hashes) for whole words, then for the prefix stems shared by inflected forms."""
    terms = [(np.arange(len(words.starts)), words.hashes)]
    for stem_length in STEM_LENGTHS:
        word_idx = np.flatnonzero(words.ends - words.starts > stem_length)
        terms.append(
            (
                word_idx,
                ~words.hash_spans(
                    words.starts[word_idx], words.starts[word_idx] + stem_length
                ),
            )
        )
    return terms


def _count_terms(batches: Batches) -> Batches:
    """Yield document counts per term and label, with a bitmap of hashed (previous word, next word) contexts."""
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for toxic in np.unique(labels):
            texts = batch["text"].filter(labels == toxic)
            for block in text_blocks(texts):
                words = Words(texts[block])
                word_idx, terms = map(np.concatenate, zip(*_extract_terms(words)))
                order = np.argsort(terms, kind="stable")
                word_idx, terms = word_idx[order], terms[order]
                starts = run_starts(terms)
                in_new_text = np.diff(words.text_index[word_idx], prepend=-1) != 0
                in_new_text[starts] = True
                yield pa.record_batch(
                    {
                        "term": terms[starts],
                        "toxic": np.full(len(starts), toxic),
                        "docs": np.add.reduceat(in_new_text, starts),
                        "contexts": np.bitwise_or.reduceat(
                            _context_bits(words)[word_idx], starts
                        ),
                    }
                )


def _context_bits(words: Words) -> np.ndarray:
    same_text = np.diff(words.text_index) == 0
    contexts = np.zeros(len(words.hashes), np.int64)
    contexts[1:] += words.hashes[:-1] * same_text
    contexts[:-1] += (words.hashes[1:] >> 8) * same_text
    return 1 << (contexts % CONTEXT_BITS)


def _learn_insult_weights(
    sample: DataFrame, seeds: list[int], toxic_fraction: float
) -> dict[int, float]:
    """Weight each term by the probability that it is an insult times the fraction of its occurrences that are toxic.

    Occurrences are counted as the smaller of a term's document count and its estimated number of distinct contexts.
    This prevents the rare words of a heavily duplicated toxic text from being learned as insults.
    """

    def count_occurrences(toxic: bool) -> Column:
        in_class = F.col("toxic") == toxic
        unset_bits = CONTEXT_BITS - F.bit_count(
            F.bit_or(F.when(in_class, F.col("contexts")))
        )
        distinct_contexts = -CONTEXT_BITS * F.log(unset_bits / CONTEXT_BITS)
        return F.zeroifnull(
            F.least(F.sum(F.when(in_class, F.col("docs"))), distinct_contexts)
        )

    counts = map_batches(
        sample, _count_terms, "term long, toxic boolean, docs long, contexts long"
    )
    terms = counts.groupBy("term").agg(
        count_occurrences(True).alias("in_toxic"),
        count_occurrences(False).alias("in_clean"),
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    is_seed = F.col("term").isin(seeds)
    insult_toxic_fraction = toxic_fraction + (1 - toxic_fraction) * INSULT_PRECISION
    log_odds = (
        F.when(is_seed, SEED_LOG_ODDS).otherwise(OTHER_LOG_ODDS)
        + in_toxic * math.log(insult_toxic_fraction / toxic_fraction)
        + in_clean * math.log(1 - INSULT_PRECISION)
    )
    weight = (in_toxic + 1) / (in_toxic + in_clean + 1) / (1 + F.exp(-log_odds))
    return dict(
        terms.filter(is_seed | (log_odds > 0))
        .select("term", F.round(weight, 3))
        .collect()
    )


def _features(word_counts: np.ndarray, abuse: np.ndarray) -> np.ndarray:
    abuse_density = 100 * abuse / (word_counts + DENSITY_SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(abuse), np.log1p(abuse_density)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior centred on ``PRIOR_COEFFICIENTS``.

    Uses Newton's method, clipping the norm of each step to 1.
    """
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(NEWTON_STEPS):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return coefficients
