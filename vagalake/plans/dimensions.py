"""Small dimension tables used in enrichment joins: channels, devices, contact types, plans and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.functions.channels import JOB_ALERT, apply_channel
from vagalake.functions.keywords import trim_white_space
from vagalake.functions.tiers import paid_flag, subscription_tier
from vagalake.sources.tables import Sources


def get_origin_channels(dim_origin: DataFrame) -> DataFrame:
    """Return the ``report_channel`` for each ``origin_id``."""
    channel = apply_channel(
        F.col("origin_code"), F.col("send_channel_code"), F.col("access_code")
    )
    return dim_origin.select("origin_id", channel.alias("report_channel"))


def get_origin_devices(dim_origin: DataFrame) -> DataFrame:
    """Return the ``apply_device_channel`` per origin and device, keeping the first entry for duplicate devices."""
    return (
        dim_origin.select("origin_id", F.posexplode("devices").alias("place", "device"))
        .groupBy("origin_id", "device.device_id")
        .agg(
            F.min_by("device.apply_device_channel", "place").alias(
                "apply_device_channel"
            )
        )
    )


def clean_contact_types(dim_contact_type: DataFrame) -> DataFrame:
    """Trim contact types and give duplicates the same ``contact_type_id``, numbered in order of their lowest key.

    The ranking sorts the dimension, which has only a few hundred action types, in a single task.
    """
    min_key = F.min("contact_type_key").over(Window.partitionBy("origem", "descricao"))
    return (
        dim_contact_type.withColumns(
            {name: trim_white_space(F.col(name)) for name in ("origem", "descricao")}
        )
        .select(
            "contact_type_key", "origem", "descricao", min_key.alias("contact_type_id")
        )
        .withColumn(
            "contact_type_id", F.dense_rank().over(Window.orderBy("contact_type_id"))
        )
    )


def alias_date_dimension(
    dim_date: DataFrame, key_alias: str, date_alias: str
) -> DataFrame:
    """Return a role-playing date dimension with its key and date aliased, dropping rows where either is null."""
    return dim_date.select(
        F.col("date_key").alias(key_alias), F.col("cal_date").alias(date_alias)
    ).dropna()


def with_tier(df: DataFrame) -> DataFrame:
    """Add ``subscription``, the tier derived from ``user_plan`` and ``user_plan_price``."""
    return df.withColumn(
        "subscription", subscription_tier(F.col("user_plan"), F.col("user_plan_price"))
    )


def plan_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every plan version with its subscription tier and paid flag."""
    plans = (
        Sources(spark, source_dir)
        .table("plan_history")
        .select("plan_key", "user_plan", "user_plan_price")
    )
    return with_tier(plans).withColumn("fl_paid_user", paid_flag(F.col("subscription")))


def apply_channel_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every application origin with the product channel it is reported under."""
    return get_origin_channels(Sources(spark, source_dir).table("dim_origin"))


def build_contact_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the cleaned contact type dimension. Types that differ only in surrounding whitespace share an id."""
    return clean_contact_types(Sources(spark, source_dir).table("dim_contact_type"))


def get_channel_origin_ids(
    spark: SparkSession, source_dir: str, channel: str = JOB_ALERT
) -> DataFrame:
    """Return the origins mapped to ``channel``, each with its distinct application count."""
    sources = Sources(spark, source_dir)
    origins = get_origin_channels(sources.table("dim_origin")).filter(
        F.col("report_channel") == channel
    )
    apply_counts = (
        sources.table("applies_src")
        .join(origins, "origin_id", "left_semi")
        .groupBy("origin_id")
        .agg(F.count_distinct("apply_id").alias("applies"))
    )
    return origins.join(apply_counts, "origin_id", "left").select(
        "origin_id", F.zeroifnull("applies").alias("applies")
    )
