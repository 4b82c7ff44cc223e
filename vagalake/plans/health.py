"""Service health check: logged requests counted by product and response status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.functions.channels import service_channel, status_class
from vagalake.functions.json_text import with_parsed_json
from vagalake.functions.times import date_to_partitions, date_from_partitions
from vagalake.functions.values import case_when
from vagalake.plans.requests import filter_valid_partition_dates
from vagalake.settings import DEFAULT_LOG_SETTINGS, LogSettings
from vagalake.sources.datasets import DAY_COLUMNS
from vagalake.sources.tables import Sources

# Substring of the request body that identifies a search triggered by a job alert.
JOB_ALERT_MARKER = "comm_jobalert"

# Mailings sent by the delivery service, in URI matching order.
MAILING_ORIGINS = (
    "sugestao_delivery_ativos",
    "sugestao_delivery_inativos",
    "aviso_de_vagas",
)


def _build_service_probes(settings: LogSettings) -> list[tuple[Column, Column]]:
    """Return a (request predicate, origin) pair for each probe. The predicates are mutually exclusive."""
    engine, uri = F.col("engine"), F.col("uri")
    is_search = engine == settings.job_search
    is_alert = F.col("request_body").contains(JOB_ALERT_MARKER)
    mailing_origin = case_when(
        (uri.contains(f"/v2/delivery/{route}/{name}"), prefix + name)
        for route, prefix in (("registry", "registry_"), ("recs", ""))
        for name in MAILING_ORIGINS
    )
    return [
        (
            is_search & ~is_alert & (uri != "/1.0/search/jobs/related-search"),
            F.lit("busca_de_vagas"),
        ),
        (is_search & is_alert, F.lit("aviso_de_vagas")),
        (engine == settings.delivery, mailing_origin),
        (engine == settings.similar_jobs, F.lit("similar_jobs")),
        (engine == settings.hirer_scorer, F.lit("vagas_gratis")),
        (engine == settings.cv_search, F.lit("talent_search")),
    ]


def get_probe_hits(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Return one row per request and matching probe, with that probe's ``origin``. All probes share a single scan.

    All recommender requests are counted, under the origin in their body, if any. An auto-apply request is counted
    under ``auto_apply`` in addition to its service's probe.
    """
    engine = F.col("engine")
    is_recommender = engine.isin(*settings.recommenders)
    with_probes = logs.withColumns(
        {
            "own_origin": case_when(_build_service_probes(settings)),
            "auto_apply": (engine == settings.job_search)
            & (F.col("uri") == "/1.0/search/jobs/auto-apply"),
            "recommender_body": F.when(is_recommender, F.col("request_body")),
        }
    )
    requests = with_parsed_json(
        with_probes,
        "request",
        F.col("recommender_body"),
        "context struct<origin string>",
    )
    service_probe = (
        is_recommender | F.col("own_origin").isNotNull(),
        F.coalesce("own_origin", "request.context.origin"),
    )
    hits = F.stack(F.lit(2), *service_probe, "auto_apply", F.lit("auto_apply")).alias(
        "passed", "origin"
    )
    return requests.select(*logs.columns, hits).filter("passed").drop("passed")


def status_hits(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Count ``hits`` per partition date, service, origin and raw status."""
    hits = get_probe_hits(filter_valid_partition_dates(logs), settings)
    counts = hits.groupBy(*DAY_COLUMNS, "engine", "origin", "status").agg(
        F.count("*").alias("hits")
    )
    return counts.select(
        date_from_partitions().alias("log_date"), "engine", "origin", "status", "hits"
    )


def with_channel_and_status_label(
    hits: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Add ``channel`` and ``status_label`` to hits, and drop those without a valid HTTP status."""
    labels = {
        "channel": service_channel(
            F.col("origin"),
            F.col("engine").isin(settings.job_search, settings.delivery),
        ),
        "status_label": status_class(F.col("status")),
    }
    return hits.withColumns(labels).filter(F.col("status_label").isNotNull())


def service_health(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Count hits as ``status_hit`` per partition date, product channel and status class."""
    # Aggregate the partition columns so filters on them run per group. Filters on grouping keys would run per request.
    partition_columns = [
        F.min(column).alias(name)
        for name, column in date_to_partitions(F.col("log_date")).items()
    ]
    return (
        with_channel_and_status_label(status_hits(logs, settings), settings)
        .groupBy("log_date", "channel", "status_label")
        .agg(F.sum("hits").alias("status_hit"), *partition_columns)
    )


def service_status_hits(
    spark: SparkSession, source_dir: str, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Count requests per day, service, traffic origin and HTTP status, before they are grouped into channels."""
    return status_hits(Sources(spark, source_dir).logs(), settings)
