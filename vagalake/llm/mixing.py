"""Resample a corpus to target domain and source weights, where a document can partly belong to several domains.

Each document has a membership vector: its domain posteriors followed by a one-hot encoding of its source. Its sampling
rate is its expected number of copies in the mixture, so expected token counts per domain and source are linear in the
rates. Projected gradient descent finds the rates between 0 and a maximum that best match the targets.

A document's gradient is the dot product of its posteriors with one small vector, plus a per-source term. Each step is
therefore one distributed aggregation, and any task can recompute any rate from those vectors and terms. The terms stay
in a table with one row per source, and only per-domain sums are collected, regardless of the number of sources.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import document_uniform_hash, read_table
from vagalake.llm.domains import (
    DomainClassifier,
    fit_domain_classifier,
    symmetric_inverse,
)
from vagalake.llm.words import IS_SPACE, terminated_bytes
from vagalake.llm.workers import (
    Batches,
    map_batches,
    per_text,
    sum_over_batches,
    to_lists,
    to_matrix,
)
from vagalake.operators.joins import lookup_join
from vagalake.session import ScratchSpace, write_scratch

log = logging.getLogger(__name__)

RateFunction = Callable[[np.ndarray, pa.Array], np.ndarray]

LOW_QUALITY = "low_quality"
# Gradient descent stops when every domain's error is within this fraction of the budget and every source's error is
# within this fraction of its own target, or when the totals barely change between steps.
TOLERANCE = 1e-3
STALL_TOLERANCE = TOLERANCE / 50


@dataclass(frozen=True)
class MixTargets:
    """Target weights and token budget for a mixture. Tokens are delimited by ASCII whitespace.

    Weights are normalized over the domains and sources present in the data, and unlisted ones get zero. If no source
    is listed, source weights are proportional to token counts raised to ``source_exponent``; if no domain is listed,
    domain shares are preserved. The budget is ``token_share`` of the corpus. A ``max_rate`` above 1 allows upsampling.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | None = None
    source_exponent: float = 0.5
    token_share: float = 0.5
    max_rate: float = 1.0


TARGETS = MixTargets({"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.04})


def mixture_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document rates and copies that upweight smaller languages and sources and downweight low quality."""
    docs = read_table(spark, source_dir, "documents")
    classifier = fit_domain_classifier(
        docs, language_and_quality(docs, read_table(spark, source_dir, "labels"))
    )
    profiles = profile_documents(docs, classifier)
    posterior_cols = (
        F.col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(classifier.domains)
    )
    mixture = fit_mixture(profiles, classifier, TARGETS)
    error_cols = F.lit(mixture.domain_error).alias("domain_error"), F.lit(
        mixture.source_error
    ).alias("source_error")
    return assign_sampling_rates(profiles, mixture).select(
        "doc_id", "source", "tokens", "rate", "copies", *posterior_cols, *error_cols
    )


def language_and_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, domain) for labelled documents: the language if the quality is good, else ``low_quality``."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    quality_labels = labels.select("doc_id", "quality").distinct()
    labelled_docs = lookup_join(
        docs.select("doc_id", "lang"), quality_labels, ["doc_id"], "inner"
    )
    return labelled_docs.select("doc_id", domain.alias("domain"))


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, stored as the gradient descent steps needed to recompute any document's sampling rate.

    Each step holds a momentum and one value per domain. ``sources`` maps each ``source_key`` to its per-step ``terms``.
    ``domain_error`` is the largest deviation of a domain from its target, relative to the budget. ``source_error`` is
    the largest deviation of a source, relative to its own target, or to its token count if the target is 0.
    """

    classifier: DomainClassifier
    sources: DataFrame
    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    domain_error: float = 0.0
    source_error: float = 0.0

    @property
    def targets_met(self) -> bool:
        return max(self.domain_error, self.source_error) <= TOLERANCE

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Join the per-source ``terms`` on ``source_key``, defaulting to zeros for sources not seen during fitting."""
        joined_df = lookup_join(
            df, self.sources.select("source_key", "terms"), ["source_key"]
        )
        return joined_df.withColumn(
            "terms", F.coalesce("terms", F.array_repeat(F.lit(0.0), len(self.steps)))
        )

    def rate_function(self) -> RateFunction:
        """Return a serializable function that executors can use to compute rates from posteriors and source terms."""
        initial_rate = self.first_rate
        max_rate = self.max_rate
        steps = self.steps

        def compute_rates(posteriors: np.ndarray, terms: pa.Array) -> np.ndarray:
            rates = prev_rates = np.full(len(posteriors), float(initial_rate))
            for (momentum, domain_gradient), source_term in zip(
                steps, to_matrix(terms, len(steps)).T
            ):
                unclipped_rates = (
                    rates
                    + momentum * (rates - prev_rates)
                    - posteriors @ domain_gradient
                    - source_term
                )
                rates, prev_rates = unclipped_rates.clip(0, max_rate), rates
            return rates

        return compute_rates


def profile_documents(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``draw``, ``tokens`` and ``posteriors`` for each input row."""

    def profile_texts(texts: pa.Array) -> pa.Array:
        text_bytes, offsets = terminated_bytes(texts)
        is_space = IS_SPACE.take(text_bytes)
        token_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_space[1:] > is_space[:-1]), offsets)
        )
        posteriors = to_lists(classifier.posteriors(texts).astype(float))
        return pa.StructArray.from_arrays(
            [token_counts, posteriors], ["tokens", "posteriors"]
        )

    profile_col = per_text(
        docs.sparkSession,
        profile_texts,
        "tokens long, posteriors array<double>",
        F.col("text").cast("binary"),
    )
    profiles = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        _sampling_draw().alias("draw"),
        profile_col.alias("found"),
    )
    return write_scratch(
        profiles.select("doc_id", "source", "draw", "found.*"), "profiles"
    )


def fit_mixture(
    profiles: DataFrame, classifier: DomainClassifier, targets: MixTargets
) -> Mixture:
    """Minimize the squared error between expected and target tokens by accelerated projected gradient descent.

    Every step uses all rows. Errors are weighted by the inverse Gram matrix of the membership vectors, so a step size
    of 1 is correct however much the domains overlap. Infeasible targets get the closest fit under that metric.
    Sources are disjoint, so their block of the matrix is diagonal. Only its Schur complement, with one row per domain,
    is inverted, and each source's term is derived from the domain values. There is no iteration limit: fitting runs
    until the targets are met or progress stalls. The result holds the residual errors, and unmet targets log a warning.

    A null source is treated like any other unlisted source. Null and empty texts have no tokens and do not affect the
    fit, and long texts are counted in full. Identical texts from one source get the same rate, duplicate rows are each
    counted, and empty input takes no steps.
    """
    if (
        min(
            *targets.domains.values(),
            *(targets.sources or {}).values(),
            targets.token_share,
            targets.max_rate,
        )
        < 0
    ):
        raise ValueError(
            "Weights, the token share and the greatest rate cannot be negative."
        )
    width = len(classifier.domains)
    initial_rate = min(targets.token_share, targets.max_rate)
    keyed_df = profiles.select(_source_key(), "tokens", "posteriors")
    source_sizes = _source_sizes(keyed_df, width)
    mixture = Mixture(classifier, source_sizes, initial_rate, targets.max_rate)
    total_tokens, domain_sums = source_sizes.agg(
        F.sum("tokens"), _weighted_array_sum("in_domains", width)
    ).first()
    budget = targets.token_share * (total_tokens or 0)
    if not budget:
        return mixture
    domain_tokens = np.array(domain_sums)
    target_tokens = budget * _shares(classifier.domains, targets.domains, domain_tokens)
    initial_total = F.col("tokens") * float(initial_rate)
    diagonal = (1 + TOLERANCE) * F.col("tokens") + 1
    sources = _with_target_tokens(source_sizes, targets, budget).withColumns(
        {"total": initial_total, "before": initial_total}
    )

    gram = np.diag(TOLERANCE * domain_tokens + 1)
    if width:
        schur_correction = source_sizes.select("in_domains", -1 / diagonal)
        gram += sum_over_batches(
            keyed_df.select("posteriors", "tokens").union(schur_correction),
            partial(_gram_matrix, width),
            gram.shape,
        )
    inverse_gram = symmetric_inverse(gram)

    error = F.col("total") - F.col("wanted")
    delta = F.col("total") - F.col("before")
    agg_exprs = [
        F.zeroifnull(
            F.max(
                F.coalesce(
                    *(
                        F.try_divide(F.abs(error), divisor)
                        for divisor in ("wanted", "tokens")
                    )
                )
            )
        ).alias("miss"),
        F.sum(F.abs(delta)).alias("moved"),
        _weighted_array_sum("in_domains", width, error / diagonal).alias("errors"),
        _weighted_array_sum("in_domains", width, delta / diagonal).alias("moves"),
    ]
    source_stats = sources.agg(*agg_exprs).first()
    totals = prev_totals = initial_rate * domain_tokens
    scratch, max_change = ScratchSpace(), np.inf
    for step in count():
        domain_error = float(np.abs(totals - target_tokens).max(initial=0) / budget)
        mixture = replace(
            mixture, domain_error=domain_error, source_error=source_stats.miss
        )
        if mixture.targets_met or max_change < STALL_TOLERANCE * budget:
            break
        momentum = step / (step + 3)
        source_correction = np.array(source_stats.errors) + momentum * np.array(
            source_stats.moves
        )
        domain_gradient = inverse_gram @ (
            totals
            + momentum * (totals - prev_totals)
            - target_tokens
            - source_correction
        )
        source_term = (
            error + momentum * delta - _dot_product("in_domains", domain_gradient)
        ) / diagonal
        updated_sources = sources.withColumn(
            "terms", F.array_append("terms", source_term)
        )
        mixture = replace(
            mixture,
            sources=updated_sources,
            steps=(*mixture.steps, (momentum, domain_gradient)),
        )
        prev_sources = sources
        sources = scratch.store(_update_source_totals(keyed_df, mixture), "sources")
        scratch.release(prev_sources)
        mixture = replace(mixture, sources=sources)
        source_stats = sources.agg(
            *agg_exprs, _weighted_array_sum("expected", width).alias("expected")
        ).first()
        totals, prev_totals = np.array(source_stats.expected), totals
        max_change = np.abs(totals - prev_totals).max(initial=source_stats.moved)
    if not mixture.targets_met:
        error_percentages = 100 * mixture.domain_error, 100 * mixture.source_error
        log.warning(
            "The rates miss a domain's target by %.2f%% of the budget, and a source's by %.2f%%.",
            *error_percentages,
        )
    return mixture


def assign_sampling_rates(profiles: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each profile's sampling ``rate`` and its ``copies``, the rate stochastically rounded using ``draw``.

    The draw hashes id and text, so rows with a null or duplicate id round independently and exact duplicates agree.
    """
    compute_rates = mixture.rate_function()
    width = len(mixture.classifier.domains)

    def add_rates(batches: Batches) -> Batches:
        for batch in batches:
            rates = compute_rates(to_matrix(batch["posteriors"], width), batch["terms"])
            yield batch.drop_columns("terms").append_column("rate", pa.array(rates))

    joined_df = mixture.with_terms(profiles.select("*", _source_key())).drop(
        "source_key"
    )
    rates_df = map_batches(
        joined_df, add_rates, f"{profiles.schema.toDDL()}, rate double"
    )
    return rates_df.withColumn("copies", _copies(F.col("rate"), F.col("draw")))


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by the number of copies that :func:`assign_sampling_rates` assigns to it.

    The rows are shuffled only if the sources table is too large to broadcast.
    """
    compute_rates = mixture.rate_function()
    classifier = mixture.classifier

    def compute_text_rates(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array(compute_rates(classifier.posteriors(texts), terms))

    joined_df = mixture.with_terms(
        docs.select(
            F.struct("*").alias("row"), _source_key(), _sampling_draw().alias("draw")
        )
    )
    rate = per_text(
        docs.sparkSession,
        compute_text_rates,
        "double",
        F.col("row.text").cast("binary"),
        F.col("terms"),
    )
    copies_df = joined_df.select("row", _copies(rate, F.col("draw")).alias("copies"))
    return copies_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that keeps null distinct from every source name."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _source_sizes(df: DataFrame, width: int) -> DataFrame:
    """Materialize each source's total ``tokens`` and per-domain counts (``in_domains``), with empty ``terms``."""
    domain_tokens = _weighted_array_sum("posteriors", width, F.col("tokens")).alias(
        "in_domains"
    )
    source_sizes = df.groupBy("source_key").agg(
        F.sum("tokens").alias("tokens"), domain_tokens
    )
    return write_scratch(
        source_sizes.withColumn("terms", F.array().cast("array<double>")), "sources"
    )


def _with_target_tokens(
    source_sizes: DataFrame, targets: MixTargets, budget: float
) -> DataFrame:
    """Add each source's target token count as ``wanted``. Use size-based weights if no listed source is present."""
    weights = [F.pow("tokens", F.lit(targets.source_exponent))]
    if targets.sources:
        configured_weights = pa.table(
            {
                "source": list(targets.sources),
                "weight": list(map(float, targets.sources.values())),
            }
        )
        configured_weights = source_sizes.sparkSession.createDataFrame(
            configured_weights
        ).select(_source_key(), "weight")
        source_sizes = lookup_join(source_sizes, configured_weights, ["source_key"])
        weights.insert(0, F.coalesce("weight", F.lit(0.0)))
    weights = [F.when(F.col("tokens") > 0, weight).otherwise(0.0) for weight in weights]
    weight_sums = source_sizes.agg(*map(F.sum, weights)).first()
    return source_sizes.withColumn(
        "wanted",
        next(
            weight * (budget / total)
            for weight, total in zip(weights, weight_sums)
            if total
        ),
    )


def _update_source_totals(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Recompute each source's expected tokens at the current rates, overall (``total``) and by domain (``expected``)."""
    compute_rates = mixture.rate_function()
    width = len(mixture.classifier.domains)

    def sum_by_source(batches: Batches) -> Batches:
        for batch in batches:
            posteriors, keys = (
                to_matrix(batch["posteriors"], width),
                batch["source_key"].dictionary_encode(),
            )
            expected_tokens = (
                compute_rates(posteriors, batch["terms"]) * batch["tokens"].to_numpy()
            )
            sums = np.array(
                [
                    np.bincount(keys.indices.to_numpy(), expected_tokens * share)
                    for share in (1.0, *posteriors.T)
                ]
            )
            yield pa.record_batch(
                [keys.dictionary, sums[0], to_lists(sums[1:].T)],
                ["source_key", "total", "expected"],
            )

    partial_sums = map_batches(
        mixture.with_terms(df),
        sum_by_source,
        "source_key string, total double, expected array<double>",
    )
    totals = partial_sums.groupBy("source_key").agg(
        F.sum("total").alias("total"),
        _weighted_array_sum("expected", width).alias("expected"),
    )
    retained_cols = (
        "source_key",
        "tokens",
        "in_domains",
        "wanted",
        "terms",
        F.col("total").alias("before"),
    )
    return mixture.sources.select(*retained_cols).join(totals, "source_key")


def _weighted_array_sum(
    array_col: str, width: int, weight: Column | float = 1.0
) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i] * weight) for i in range(width))).cast(
        "array<double>"
    )


def _dot_product(array_col: str, vector: np.ndarray) -> Column:
    return sum(
        (F.col(array_col)[i] * value for i, value in enumerate(vector.tolist())),
        F.lit(0.0),
    )


def _sampling_draw() -> Column:
    return document_uniform_hash("mixture")


def _copies(rate: Column, draw: Column) -> Column:
    return F.floor(rate + draw).cast("int")


def _shares(
    names: Sequence[str], weights: Mapping[str, float], default: np.ndarray
) -> np.ndarray:
    active_weights = np.array([weights.get(name, 0.0) for name in names]) * (
        default > 0
    )
    return (
        active_weights / active_weights.sum()
        if active_weights.any()
        else default / (default.sum() or 1)
    )


def _gram_matrix(width: int, batch: pa.RecordBatch) -> np.ndarray:
    """Sum the outer products of the first column's vectors, weighted by the second column."""
    vectors = to_matrix(batch[0], width)
    return (vectors.T * batch[1].to_numpy()) @ vectors
