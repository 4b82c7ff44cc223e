"""Streaming jobs on warehouse data: application enrichment and contact-to-application matching.

Rows can arrive months late, so no watermark could safely evict state. State is stored in partitioned tables
instead. Each micro-batch reads only the partitions around its own dates and shuffles only the stored rows that
match its keys. Replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vagalake.days import Days
from vagalake.functions.times import hours_between, time_bucket
from vagalake.operators.joins import lookup_join, prefilter_by_keys
from vagalake.plans.enrich import build_enriched_applies
from vagalake.plans.merge import CANDIDATE_JOB_KEYS
from vagalake.plans.warehouse import build_raw_applies
from vagalake.session import persisted
from vagalake.settings import RESPONSE_WINDOW
from vagalake.sources.datasets import ENRICHED_APPLIES
from vagalake.sources.files import Folder, write_partitions
from vagalake.sources.lake import Lake
from vagalake.sources.tables import Sources
from vagalake.sources.updatable import StateLayout, UpdatableTable, get_new_rows
from vagalake.streaming.feeds import create_batch_writer, start

APPLY_SCHEMA = (
    "apply_id bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint"
)
CONTACT_SCHEMA = "contact_id bigint, contact_ts timestamp_ntz, usr_id bigint, vag_id bigint, emp_id bigint"
MATCH_SCHEMA = f"contact_id bigint, {APPLY_SCHEMA}, emp_id bigint, contact_ts timestamp_ntz, wait_hours double"


def start_applies_enrichment(
    applies: DataFrame,
    sources: Sources,
    lake: Lake,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich streaming applications and append each distinct row once to its daily partition in the lake."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if days := Days.seen_in(batch_df, "apply_datetime"):
            raw_df = build_raw_applies(batch_df, sources.dimension("plan_history"))
            with persisted(
                build_enriched_applies(raw_df, sources.dimension("dim_origin"))
            ) as enriched_df:
                lake.write(
                    ENRICHED_APPLIES,
                    get_new_rows(enriched_df, lake.read(ENRICHED_APPLIES, days)),
                    replace=False,
                )

    return start(create_batch_writer(applies, process_batch), checkpoint_dir, every)


def match_contacts(applies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each contact to every application for the same candidate and job in the preceding two weeks.

    The join key includes a two-week time bucket, so only rows that are close in time are compared.
    """
    apply_ts = F.col("apply_datetime")
    contact_ts = F.col("contact_ts")
    apply_bucket = time_bucket(apply_ts, RESPONSE_WINDOW)
    matches = lookup_join(
        contacts.withColumn("slot", time_bucket(contact_ts, RESPONSE_WINDOW)),
        applies.withColumn("slot", F.explode(F.array(apply_bucket, apply_bucket + 1))),
        [*CANDIDATE_JOB_KEYS, "slot"],
        "inner",
        contact_ts.between(apply_ts, apply_ts + F.lit(RESPONSE_WINDOW)),
    )
    wait_hours = hours_between(apply_ts, contact_ts).alias("wait_hours")
    return matches.select(
        "contact_id",
        "apply_id",
        apply_ts,
        *CANDIDATE_JOB_KEYS,
        "emp_id",
        contact_ts,
        wait_hours,
    )


def start_contact_matching(
    applies: DataFrame,
    contacts: DataFrame,
    folder: str,
    every: str | None = None,
    layout: StateLayout = StateLayout(),
) -> StreamingQuery:
    """Join the application and contact streams, regardless of arrival order or lateness.

    Each row is stored with the ID of the batch it first arrived in, and a match belongs to the later batch of its
    two rows. Every match is therefore emitted exactly once and written to that batch's partitions.
    """
    spark = applies.sparkSession
    applies = applies.select("apply_id", "apply_datetime", *CANDIDATE_JOB_KEYS)
    contacts = contacts.select(
        "contact_id", "contact_ts", *CANDIDATE_JOB_KEYS, "emp_id"
    )
    applies_state, contacts_state = (
        UpdatableTable(
            spark,
            f"{folder}/{name}",
            f"{schema}, batch int",
            layout.part(time_col, CANDIDATE_JOB_KEYS),
        )
        for name, schema, time_col in (
            ("applications", APPLY_SCHEMA, "apply_datetime"),
            ("contacts", CONTACT_SCHEMA, "contact_ts"),
        )
    )

    def read_state(
        table: UpdatableTable,
        time_col: str,
        events: DataFrame,
        first_day: Column,
        last_day: Column,
    ) -> DataFrame:
        """Read the state rows matching the events' keys from the partitions covering each event's date range."""
        days = events.select(
            *CANDIDATE_JOB_KEYS,
            F.explode(F.sequence(first_day, last_day)).alias(time_col),
        )
        return prefilter_by_keys(
            table.read(table.parts_of(days)), events, CANDIDATE_JOB_KEYS
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        applies_state.add_missing(
            events.select(*applies.columns).dropna(subset=["apply_datetime"]),
            batch=batch_id,
        )
        contacts_state.add_missing(
            events.select(*contacts.columns).dropna(subset=["contact_ts"]),
            batch=batch_id,
        )

        apply_day = F.to_date("apply_datetime")
        contact_day = F.to_date("contact_ts")
        window_days = RESPONSE_WINDOW.days
        event_day = F.coalesce(apply_day, contact_day)
        stored_applies = read_state(
            applies_state,
            "apply_datetime",
            events,
            F.coalesce(apply_day, contact_day - window_days),
            event_day,
        )
        stored_contacts = read_state(
            contacts_state,
            "contact_ts",
            events,
            event_day,
            F.coalesce(contact_day, apply_day + window_days),
        )
        is_new = F.col("batch") == batch_id
        matches = match_contacts(stored_applies.filter(is_new), stored_contacts).union(
            match_contacts(
                stored_applies.filter(~is_new), stored_contacts.filter(is_new)
            )
        )
        partition_cols = {
            "month": F.year("contact_ts") * 100 + F.month("contact_ts"),
            "batch": F.lit(batch_id),
        }
        write_partitions(
            matches.withColumns(partition_cols),
            f"{folder}/matches",
            list(partition_cols),
        )

    event_stream = applies.unionByName(contacts, allowMissingColumns=True).dropna(
        subset=CANDIDATE_JOB_KEYS
    )
    return start(
        create_batch_writer(event_stream, process_batch), f"{folder}/progress", every
    )


def read_contact_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches that :func:`start_contact_matching` has written to ``folder``."""
    matches_dir = Folder(spark, folder) / "matches"
    return matches_dir.read(
        f"{MATCH_SCHEMA}, month int, batch int", matches_dir.matching("month=*")
    ).drop("month", "batch")
