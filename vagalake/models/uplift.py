"""Estimate the uplift in contact rate from paid plans.

A model of score, channel and month is fitted on free-plan applications and predicts the counterfactual contact
probability of each paid application. Other confounders are not controlled for, so the result is an observational
association, not a causal effect.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.tiers import FREE_TIERS, PAID_TIERS
from vagalake.functions.times import month_start
from vagalake.functions.values import case_when
from vagalake.models.contacts import (
    contact_examples,
    fit_contact_model,
    aggregate_examples,
    with_categorical_features,
)
from vagalake.session import materialize
from vagalake.sources.tables import Sources

Z_SCORE_95 = 1.96


def tier_uplift(examples: DataFrame) -> DataFrame:
    """Compare each paid tier's contact rate with its free-plan ``expected_rate``, with a 95% confidence interval.

    ``free_contact_rate`` is the unadjusted rate of the free plans. Without free-plan applications there is no
    baseline, and the comparison columns are null.
    """
    with_month = examples.withColumn(
        "month", month_start(F.col("apply_date")).cast("string")
    )
    aggregated = materialize(
        aggregate_examples(
            with_categorical_features(with_month, ["unscored", "channel", "month"]),
            "subscription",
        )
    )
    tier = F.col("subscription")
    weight = F.col("weight")
    label = F.col("label")
    free_examples = aggregated.filter(tier.isin(*FREE_TIERS)).drop("subscription")
    free_rate = F.lit(
        free_examples.agg(F.sum(weight * label) / F.sum(weight)).first()[0]
    ).cast("double")
    scored = fit_contact_model(free_examples).transform(aggregated)

    apply_count = F.sum(weight)
    residual = F.when(free_rate.isNotNull(), label - F.col("probability"))
    rate = F.sum(weight * label) / apply_count
    uplift = F.sum(weight * residual) / apply_count
    mean_square = F.sum(weight * (residual**2 + label * (1 - label))) / apply_count
    sampling_variance = F.greatest(mean_square - uplift**2, F.lit(0.0)) / apply_count
    model_variance = case_when(
        (tier == name, variance) for name, variance in _model_variances(scored).items()
    )
    std_error = F.when(uplift.isNotNull(), F.sqrt(sampling_variance + model_variance))
    return (
        scored.filter(tier.isin(*PAID_TIERS))
        .groupBy(tier)
        .agg(
            apply_count.alias("applies"),
            F.round(F.sum(weight * label)).cast("bigint").alias("contacted"),
            rate.alias("contact_rate"),
            free_rate.alias("free_contact_rate"),
            (rate - uplift).alias("expected_rate"),
            uplift.alias("uplift"),
            F.try_divide(rate, rate - uplift).alias("rate_ratio"),
            std_error.alias("std_error"),
            (uplift - Z_SCORE_95 * std_error).alias("uplift_low"),
            (uplift + Z_SCORE_95 * std_error).alias("uplift_high"),
        )
    )


def _model_variances(scored: DataFrame) -> dict[str, float]:
    """Estimate the variance of each paid tier's expected rate due to coefficient uncertainty (delta method).

    Spark aggregates one information matrix per tier, with a row and a column for the intercept and each feature.
    Its first row is the gradient of the tier's expected contacts.
    """
    features = F.concat(F.array(F.lit(1.0)), vector_to_array("features"))
    binomial_variance = (
        F.col("weight") * F.col("probability") * (1 - F.col("probability"))
    )
    entries = (
        scored.select("*", F.posexplode(features).alias("row", "left"))
        .filter(F.col("left") != 0)
        .select("*", F.posexplode(features).alias("column", "right"))
        .filter(F.col("right") != 0)
        .groupBy("subscription", "row", "column")
        .agg(
            F.sum(binomial_variance * F.col("left") * F.col("right")).alias("value"),
            F.sum("weight").alias("applies"),
        )
        .collect()
    )
    size = 1 + max((entry.row for entry in entries), default=0)
    apply_counts = {
        entry.subscription: entry.applies
        for entry in entries
        if entry.row == entry.column == 0
    }
    information = np.zeros((size, size))
    gradients = {tier: np.zeros(size) for tier in PAID_TIERS}
    for tier, row, column, value, _ in entries:
        if tier in FREE_TIERS:
            information[row, column] += value
        elif tier in PAID_TIERS and row == 0:
            gradients[tier][column] = value / apply_counts[tier]
    covariance = np.linalg.pinv(information, rcond=1e-10, hermitian=True)
    return {
        tier: float(gradient @ covariance @ gradient)
        for tier, gradient in gradients.items()
    }


def paid_plan_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each paid tier's contact rate uplift, controlling for match score, channel and month."""
    return tier_uplift(contact_examples(Sources(spark, source_dir)))
