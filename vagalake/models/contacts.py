"""Models of the probability that an application leads to a recruiter contact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.analytics.applications import with_report_channel
from vagalake.days import Days
from vagalake.functions.tiers import QUALIFIED_SCORE_THRESHOLD
from vagalake.operators.joins import with_followed_flag
from vagalake.plans.current_applies import get_latest_versions
from vagalake.plans.dimensions import get_origin_channels, with_tier
from vagalake.plans.merge import CANDIDATE_JOB_KEYS
from vagalake.session import materialize, new_scratch_path
from vagalake.settings import RESPONSE_WINDOW
from vagalake.sources.tables import Sources

SCORED_DAYS = Days.between(date(2024, 1, 1), date(2024, 3, 15))

# L2 regularization strength, in examples. Shrinking coefficients towards 0 stabilises rare categories.
PRIOR_EXAMPLES = 25


def contact_outcomes(sources: Sources) -> DataFrame:
    """Flag the latest version of each application with whether it was ``contacted`` within two weeks."""
    applies_df = get_latest_versions(sources.table("applies_src")).dropna(
        subset=["apply_datetime", *CANDIDATE_JOB_KEYS]
    )
    return with_followed_flag(
        applies_df,
        sources.table("contacts_src"),
        CANDIDATE_JOB_KEYS,
        event_time="apply_datetime",
        outcome_time="contact_ts",
        within=RESPONSE_WINDOW,
        name="contacted",
    )


def contact_examples(sources: Sources) -> DataFrame:
    """Build labelled examples from the features known at application time: channel, tier and match score.

    ``match`` is the score's offset from the qualified threshold in units of 0.1, rounded to one decimal place. It is
    0 where ``unscored`` is true.
    """
    plans_df = sources.dimension("plan_history").select(
        "plan_key", "user_plan", "user_plan_price"
    )
    enriched_df = (
        contact_outcomes(sources)
        .join(get_origin_channels(sources.dimension("dim_origin")), "origin_id", "left")
        .join(plans_df, "plan_key", "left")
    )
    clipped_score = (
        F.when(F.col("score") < 0, 0)
        .when(F.col("score") > 1, 1)
        .otherwise(F.col("score"))
    )
    return with_tier(with_report_channel(enriched_df)).select(
        "apply_id",
        "apply_date",
        "contacted",
        "channel",
        "subscription",
        F.zeroifnull(
            F.round((clipped_score - QUALIFIED_SCORE_THRESHOLD) * 10, 1)
        ).alias("match"),
        clipped_score.isNull().alias("unscored"),
    )


def with_categorical_features(
    examples_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add ``traits``, the model's categorical features, as an array of ``column=value`` strings."""
    return examples_df.withColumn(
        "traits",
        F.array(*(F.format_string(f"{name}=%s", name) for name in categorical_cols)),
    )


def aggregate_examples(examples_df: DataFrame, *group_cols: str) -> DataFrame:
    """Group examples by ``group_cols`` and features, with the count as ``weight`` and the contact rate as ``label``.

    This makes the training cost independent of the number of applications.
    """
    contact_rate = F.avg(F.col("contacted").cast("double"))
    return examples_df.groupBy(*group_cols, "match", "traits").agg(
        F.count("*").alias("weight"), contact_rate.alias("label")
    )


def fit_contact_model(aggregated_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the contact ``probability`` from ``match`` and ``traits``.

    A pseudo-count of 0.5 per class keeps the fit well defined even without positive examples. Categories not seen in
    training are ignored.
    """
    prior_df = aggregated_df.sparkSession.sql(
        "SELECT 0d AS match, array('prior') AS traits, 1L AS weight, 0.5d AS label"
    )
    aggregated_df = materialize(aggregated_df.unionByName(prior_df))
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probability",
        regParam=PRIOR_EXAMPLES / aggregated_df.agg(F.sum("weight")).first()[0],
    )
    stages = [
        CountVectorizer(inputCol="traits", outputCol="trait_flags"),
        VectorAssembler(inputCols=["match", "trait_flags"], outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(aggregated_df)


def calibration_curve(outcomes_df: DataFrame) -> DataFrame:
    """Return the contact rate for each distinct score, fitted by isotonic (non-decreasing) regression.

    Spark first pools adjacent violators within each range partition, so only the pooled blocks are merged on a
    single node.
    """
    score_stats_df = materialize(
        outcomes_df.filter(F.col("score").isNotNull())
        .groupBy("score")
        .agg(F.count("*").alias("examples"), F.count_if("contacted").alias("contacted"))
        .withColumn("rate", F.col("contacted") / F.col("examples"))
    )
    if score_stats_df.isEmpty():
        return score_stats_df.withColumnRenamed("rate", "fitted_rate")
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="examples",
        predictionCol="fitted_rate",
    )
    return isotonic.fit(score_stats_df).transform(score_stats_df).drop("rate")


def contact_propensity(
    spark: SparkSession,
    source_dir: str,
    scored_days: Days = SCORED_DAYS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the contact model, save it to the new directory ``model_dir``, and score applications with the saved model.

    Training data ends two weeks before the first scored day to prevent label leakage from the scoring period.
    """
    examples_df = materialize(contact_examples(Sources(spark, source_dir)))
    examples_df = with_categorical_features(
        examples_df, ["unscored", "channel", "subscription"]
    )
    training_df = examples_df.filter(
        F.col("apply_date") < F.lit(scored_days.first - RESPONSE_WINDOW)
    )
    model_dir = model_dir or new_scratch_path(spark, "contact-model")
    fit_contact_model(aggregate_examples(training_df)).save(model_dir)
    scored_df = PipelineModel.load(model_dir).transform(
        examples_df.filter(scored_days.covers(F.col("apply_date")))
    )
    return scored_df.select("apply_id", "apply_date", "contacted", "probability")


def score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calibrated contact probability per match score, for validating the report's quality bands."""
    return calibration_curve(contact_outcomes(Sources(spark, source_dir)))
