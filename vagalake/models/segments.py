"""K-means segmentation of candidates by application behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.channels import JOB_SEARCH
from vagalake.functions.tiers import QUALIFIED_SCORE_THRESHOLD
from vagalake.plans.workspace import Workspace
from vagalake.session import materialize
from vagalake.sources.datasets import ENRICHED_APPLIES

# A standard deviation below this is only rounding error, so the feature is treated as constant.
CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_applicant_features(applies_df: DataFrame) -> DataFrame:
    """Compute each candidate's application count, active days, and shares of qualified and job-search applications."""
    return (
        applies_df.filter(F.col("usr_id").isNotNull())
        .groupBy("usr_id")
        .agg(
            F.count("*").alias("applies"),
            F.count_distinct("apply_date").alias("active_days"),
            (
                F.count_if(F.col("score") >= QUALIFIED_SCORE_THRESHOLD) / F.count("*")
            ).alias("qualified_share"),
            (F.count_if(F.col("report_channel") == JOB_SEARCH) / F.count("*")).alias(
                "search_share"
            ),
        )
    )


def with_segment(features_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment``, after log-transforming the counts and standardising all features."""
    features_df = materialize(features_df)
    features = [
        F.log("applies"),
        F.log("active_days"),
        F.col("qualified_share"),
        F.col("search_share"),
    ]
    stats = features_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if (stddev or 0) > CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled:
        return features_df.withColumn("segment", F.lit(0))

    vectors_df = features_df.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")


def candidate_segments(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    num_segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Return each applicant's features and segment, for use as a reporting dimension alongside the tiers."""
    features_df = build_applicant_features(
        Workspace.open(spark, source_dir, lake_dir).read(ENRICHED_APPLIES)
    )
    return with_segment(features_df, num_segments, seed)
