"""Streaming jobs on the request log: typed job searches, hourly service health and recruiter sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vagalake.functions.channels import CLIENT_ERROR, SERVER_ERROR
from vagalake.functions.keywords import classification_tags, normalize_keywords
from vagalake.functions.times import hour_start, local_time
from vagalake.operators.intervals import merge_sessions
from vagalake.operators.joins import prefilter_by_keys, split_by_keys
from vagalake.plans.health import get_probe_hits, with_channel_and_status_label
from vagalake.plans.requests import (
    cv_searches,
    job_searches,
    filter_valid_partition_dates,
)
from vagalake.settings import SESSION_GAP, DEFAULT_LOG_SETTINGS, LogSettings
from vagalake.sources.datasets import DAY_COLUMNS, RAW_JOB_SEARCHES
from vagalake.sources.files import Folder, create_empty_df
from vagalake.sources.tables import SCHEMAS
from vagalake.sources.updatable import StateLayout, UpdatableTable
from vagalake.streaming.feeds import create_batch_writer, start

HEALTH_SCHEMA = "hour_start timestamp_ntz, channel string, hits bigint, client_errors bigint, server_errors bigint"
HEALTH_LAYOUT = StateLayout(days=32, buckets=1)
SESSION_SCHEMA = (
    "recruiter_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "searches bigint, empty_searches bigint"
)


def live_job_searches(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Return job searches with normalised keywords and tags, the only enrichment that requires no join."""
    return job_searches(logs, settings).select(
        *(column for column in RAW_JOB_SEARCHES.columns if column != "aux_id"),
        normalize_keywords(F.col("keywords")).alias("keywords_norm"),
        classification_tags(F.col("query_classification")).alias(
            "query_classification_tags"
        ),
    )


def start_job_searches(
    logs: DataFrame,
    folder: str,
    every: str | None = None,
    settings: LogSettings = DEFAULT_LOG_SETTINGS,
) -> StreamingQuery:
    """Append job searches as they arrive, partitioned by lake day. The query is stateless and needs no shuffle."""
    writer = (
        live_job_searches(logs, settings)
        .writeStream.format("parquet")
        .partitionBy(*DAY_COLUMNS)
    )
    return start(writer.option("path", f"{folder}/rows"), f"{folder}/progress", every)


def read_committed_job_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by :func:`start_job_searches`. The sink's metadata log excludes uncommitted files."""
    empty_df = live_job_searches(create_empty_df(spark, SCHEMAS["request_logs"]))
    sink_dir = Folder(spark, folder) / "rows"
    return (
        spark.read.schema(empty_df.schema)
        .parquet(sink_dir.path)
        .select(*empty_df.columns)
        if sink_dir.exists()
        else empty_df
    )


def hourly_health(
    logs: DataFrame, settings: LogSettings = DEFAULT_LOG_SETTINGS
) -> DataFrame:
    """Count hits and errors per product channel and local event-time hour."""
    logs_with_hour = filter_valid_partition_dates(logs).withColumn(
        "hour_start", hour_start(local_time(F.col("log_ts"), settings.time_zone))
    )
    hits = with_channel_and_status_label(
        get_probe_hits(logs_with_hour.dropna(subset=["hour_start"]), settings), settings
    )
    return hits.groupBy("hour_start", "channel").agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("status_label") == CLIENT_ERROR).alias("client_errors"),
        F.count_if(F.col("status_label") == SERVER_ERROR).alias("server_errors"),
    )


def get_service_health_table(spark: SparkSession, folder: str) -> UpdatableTable:
    """Return the table of hourly counts that :func:`start_service_health` maintains in ``folder``."""
    return UpdatableTable(
        spark, folder, HEALTH_SCHEMA, HEALTH_LAYOUT.part("hour_start")
    )


def start_service_health(
    logs: DataFrame,
    folder: str,
    every: str | None = None,
    settings: LogSettings = DEFAULT_LOG_SETTINGS,
) -> StreamingQuery:
    """Maintain the hourly service health table by upserting the counts that each micro-batch changes.

    There is no watermark, so late requests are always counted. The state holds one row per hour and channel,
    about 100,000 rows a year regardless of traffic.
    """
    table = get_service_health_table(logs.sparkSession, folder)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Run this even on a replay that the table skips: streaming state only advances if the batch is evaluated.
        partitions = table.parts_of(updates_df)

        def merge_updates() -> tuple[list[int], DataFrame]:
            unchanged_df = table.read(partitions).join(
                updates_df, ["hour_start", "channel"], "left_anti"
            )
            return partitions, unchanged_df.unionByName(updates_df)

        table.update(f"batch-{batch_id}", merge_updates)

    return start(
        create_batch_writer(hourly_health(logs, settings), process_batch).outputMode(
            "update"
        ),
        f"{folder}/progress",
        every,
    )


def get_recruiter_sessions_table(
    spark: SparkSession, folder: str, layout: StateLayout = StateLayout()
) -> UpdatableTable:
    """Return the :func:`start_recruiter_sessions` table in ``folder``, partitioned by session end and recruiter."""
    return UpdatableTable(
        spark, folder, SESSION_SCHEMA, layout.part("session_end", ["recruiter_id"])
    )


def start_recruiter_sessions(
    logs: DataFrame,
    folder: str,
    every: str | None = None,
    settings: LogSettings = DEFAULT_LOG_SETTINGS,
    layout: StateLayout = StateLayout(),
) -> StreamingQuery:
    """Maintain a table of recruiters' CV search sessions, including open sessions.

    Each search starts as its own session and is merged with the stored sessions, so a late search can extend a
    session, bridge two or start a new one. Only the sessions of recruiters in the batch are merged again, and only
    the partitions containing a session near a new search are rewritten.
    """
    table = get_recruiter_sessions_table(logs.sparkSession, folder, layout)
    searches = cv_searches(logs, settings).dropna(
        subset=["recruiter_id", "search_datetime"]
    )
    single_search_sessions = searches.select(
        "recruiter_id",
        F.col("search_datetime").alias("session_start"),
        F.col("search_datetime").alias("session_end"),
        F.lit(1).alias("searches"),
        F.when(F.col("num_cvs") == 0, 1).otherwise(0).alias("empty_searches"),
    )

    def process_batch(new_sessions: DataFrame, batch_id: int) -> None:
        table.update(
            f"batch-{batch_id}", lambda: merged_sessions(table, new_sessions, layout)
        )

    return start(
        create_batch_writer(single_search_sessions, process_batch),
        f"{folder}/progress",
        every,
    )


def merged_sessions(
    table: UpdatableTable, new_sessions: DataFrame, layout: StateLayout
) -> tuple[list[int], DataFrame]:
    """Return the partitions affected by new searches and all of their sessions after merging.

    Sessions are partitioned by end time, so a session that spans a search is in the search's period or a later one.
    """
    gap, keys = F.lit(SESSION_GAP), ["recruiter_id"]
    lookup_times = F.array(
        F.col("session_end") - gap, "session_end", F.col("session_end") + gap
    )
    nearby_partitions = table.parts_of(
        new_sessions.withColumn("session_end", F.explode(lookup_times))
    )
    earliest_by_bucket = {
        part % layout.buckets: part for part in reversed(nearby_partitions)
    }
    stored_sessions = table.read(
        part
        for part in table.stored_parts()
        if part >= earliest_by_bucket.get(part % layout.buckets, part + 1)
    )
    spanned_partitions = F.sequence(
        layout.part("session_start", keys), table.partition, F.lit(layout.buckets)
    )
    overlapping_sessions = stored_sessions.filter(
        F.arrays_overlap(
            spanned_partitions, F.lit(nearby_partitions).cast("array<int>")
        )
    )
    partitions = sorted(
        {
            *table.parts_of(new_sessions),
            *table.parts_of(
                prefilter_by_keys(overlapping_sessions, new_sessions, keys)
            ),
        }
    )

    affected_df, unaffected_df = split_by_keys(
        table.read(partitions), new_sessions, keys
    )
    merged_df = merge_sessions(
        affected_df.unionByName(new_sessions),
        keys,
        SESSION_GAP,
        ["searches", "empty_searches"],
    )
    return partitions, unaffected_df.unionByName(merged_df)
