"""Markov chain multi-touch attribution of a candidate's first contact to the channels they applied through."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.analytics.applications import with_report_channel
from vagalake.operators.joins import lookup_join, with_first_after
from vagalake.operators.ordered import with_previous
from vagalake.plans.current_applies import get_latest_versions
from vagalake.plans.dimensions import get_origin_channels
from vagalake.session import materialize
from vagalake.sources.tables import Sources

START, WON, LOST = "<start>", "<won>", "<lost>"
CREDIT_SCHEMA = (
    "channel string, touches bigint, removal_effect double, credited_users double"
)

TransitionCounts = Mapping[tuple[str, str], int]


def count_transitions(
    touches_df: DataFrame, contacts_df: DataFrame
) -> TransitionCounts:
    """Count state transitions in user journeys, from the start state through channels to an absorbing state.

    A user converts at their first contact at or after their first touch, and later touches are ignored. The result
    has at most one entry per pair of states, regardless of the number of users.
    """
    order_cols = ["apply_datetime", "apply_id"]
    touches_df = materialize(touches_df.select("usr_id", *order_cols, "channel"))
    first_touches_df = touches_df.groupBy("usr_id").agg(
        F.min("apply_datetime").alias("first_touch")
    )
    conversions_df = with_first_after(
        first_touches_df, contacts_df, ["usr_id"], "first_touch", "contact_ts"
    )
    has_contact = F.col("contact_ts").isNotNull()
    eligible_touches_df = (
        lookup_join(touches_df, conversions_df, ["usr_id"])
        .filter(~has_contact | (F.col("apply_datetime") <= F.col("contact_ts")))
        .select(*touches_df.columns, has_contact.alias("won"))
    )
    journeys_df = with_previous(
        eligible_touches_df, ["usr_id"], order_cols, F.col("channel"), "source"
    )

    # Each touch leads to another touch or to an end state, so count it as final and undo that if it has a successor.
    transitions: Counter[tuple[str, str]] = Counter()
    for source, channel, converted, count in (
        journeys_df.groupBy("source", "channel", "won").count().collect()
    ):
        end_state = WON if converted else LOST
        transitions[source or START, channel] += count
        transitions[channel, end_state] += count
        if source:
            transitions[source, end_state] -= count
    return +transitions


def conversion_probability(
    transitions: TransitionCounts, removed_channel: str | None = None
) -> float:
    """Return the Markov chain's conversion probability, treating users who enter ``removed_channel`` as lost."""
    states = sorted({source for source, _ in transitions})
    counts = np.array(
        [
            [transitions.get((source, target), 0) for target in (*states, WON, LOST)]
            for source in states
        ]
    )
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    if removed_channel:
        transition_matrix[states.index(removed_channel)] = 0
    transient_probs = transition_matrix[:, : len(states)]
    conversion_probs = transition_matrix[:, len(states)]
    return float(
        np.linalg.solve(np.eye(len(states)) - transient_probs, conversion_probs)[
            states.index(START)
        ]
    )


def channel_credits(
    transitions: TransitionCounts,
) -> list[tuple[str, int, float | None, float | None]]:
    """Return each channel's touch count, removal effect, and conversions attributed in proportion to that effect."""
    inbound_counts: Counter[str] = Counter()
    for (_, target), count in transitions.items():
        inbound_counts[target] += count
    channels = sorted(set(inbound_counts) - {WON, LOST})
    if not inbound_counts[WON]:
        return [(channel, inbound_counts[channel], None, None) for channel in channels]

    baseline = conversion_probability(transitions)
    removal_effects = {
        channel: max(0.0, 1 - conversion_probability(transitions, channel) / baseline)
        for channel in channels
    }
    credit_scale = inbound_counts[WON] / sum(removal_effects.values())
    return [
        (channel, inbound_counts[channel], effect, effect * credit_scale)
        for channel, effect in removal_effects.items()
    ]


def channel_journey_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute converted candidates to channels by removal effect rather than by last touch."""
    sources = Sources(spark, source_dir)
    applies_df = get_latest_versions(sources.table("applies_src")).dropna(
        subset=["usr_id", "apply_datetime"]
    )
    touches_df = with_report_channel(
        applies_df.join(
            get_origin_channels(sources.dimension("dim_origin")), "origin_id", "left"
        )
    )
    credits = channel_credits(
        count_transitions(touches_df, sources.table("contacts_src"))
    )
    return spark.createDataFrame(credits, CREDIT_SCHEMA)
