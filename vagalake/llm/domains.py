"""Softmax classifier that predicts posterior domain probabilities for each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vagalake.llm.corpus import sample_labelled_documents
from vagalake.llm.words import terminated_bytes
from vagalake.llm.workers import per_text, to_lists, to_matrix

MAX_LABELLED_DOCS = 10_000
FEATURE_BITS = 9
FEATURES = 2**FEATURE_BITS
# Features are in [0, 1] and are quantized to this many steps before being collected to the driver.
FEATURE_QUANTIZATION_STEPS = 2**14
PAIR_HASH_MULTIPLIER = np.uint16(40_503)
TRAINING_STEPS = 300
L2_PENALTY = 1e-6


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model with one weight column and one bias per domain. Domains are sorted alphabetically."""

    domains: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of domain probabilities per text. Nulls are treated as empty strings."""
        return _softmax(extract_byte_pair_features(texts) @ self.weights + self.biases)


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled_docs: int = MAX_LABELLED_DOCS
) -> DomainClassifier:
    """Fit the classifier on up to ``max_labelled_docs`` documents that appear in ``labels`` (doc_id, domain).

    Features are extracted on the executors, so raw text is never collected. With no labels, the model has no domains.
    """

    def extract_quantized_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            np.rint(
                extract_byte_pair_features(texts) * FEATURE_QUANTIZATION_STEPS
            ).astype(np.int16)
        )

    sample = sample_labelled_documents(docs, labels, "domain", max_labelled_docs)
    features = per_text(
        docs.sparkSession,
        extract_quantized_features,
        "array<short>",
        F.col("text").cast("binary"),
    ).alias("features")
    table = sample.select("doc_id", F.col("domain").cast("string"), features).toArrow()
    if not len(table):
        return DomainClassifier([], np.zeros((FEATURES, 0)), np.zeros(0))
    sort_order = np.argsort(table["doc_id"].to_numpy())
    inputs = np.ones((len(table), FEATURES + 1), np.float32)
    np.divide(
        to_matrix(table["features"], FEATURES)[sort_order],
        np.float32(FEATURE_QUANTIZATION_STEPS),
        out=inputs[:, :-1],
    )
    domains, class_ids = np.unique(
        table["domain"].to_numpy()[sort_order], return_inverse=True
    )
    return DomainClassifier(
        domains.tolist(), *_fit_logistic_regression(inputs, class_ids)
    )


def extract_byte_pair_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed byte-bigram frequencies. Rows have unit L2 norm."""
    data, offsets = terminated_bytes(texts)
    bigrams = np.roll(data, 1).astype(np.uint16) << 8 | data
    flat_indices = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))
    flat_indices += (bigrams * PAIR_HASH_MULTIPLIER) >> (16 - FEATURE_BITS)
    counts = np.bincount(flat_indices, minlength=len(texts) * FEATURES).reshape(
        -1, FEATURES
    )
    return np.sqrt(counts / np.diff(offsets)[:, None], dtype=np.float32)


def symmetric_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using its eigendecomposition.

    ``np.linalg.inv`` can hang indefinitely: the threaded LU in OpenBLAS 0.3.30 deadlocks if it is the first threaded
    call after a fork, and launching Spark's JVM forks the process.
    """
    return np.linalg.pinv(matrix, hermitian=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    inputs: np.ndarray, class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit multinomial logistic regression using Bohning's fixed Hessian bound, so updates cannot overshoot.

    The last input column is the constant 1, and its weights are the biases.
    """
    targets = np.eye(class_ids.max() + 1, dtype=np.float32)[class_ids]
    hessian_bound = (inputs.T @ inputs).astype(float) / (2 * len(inputs))
    preconditioner = symmetric_inverse(
        hessian_bound + 10 * L2_PENALTY * np.eye(FEATURES + 1)
    )
    weights = np.zeros((FEATURES + 1, targets.shape[1]), np.float32)
    for _ in range(TRAINING_STEPS):
        weights -= preconditioner @ (
            inputs.T @ (_softmax(inputs @ weights) - targets) / len(inputs)
            + L2_PENALTY * weights
        )
    return weights[:-1], weights[-1]
