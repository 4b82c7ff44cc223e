"""Test the models against brute-force references, held-out outcomes and synthetic data with known effects."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows, run_sql, get_expected_rows
from tests.frames import create_df
from vagalake.analytics.demand import get_searches_with_query
from vagalake.days import Month
from vagalake.models import attribution, contacts, forecast, segments, topics, uplift
from vagalake.plans.workspace import Workspace
from vagalake.sources.tables import Sources

EXAMPLES_SCHEMA = "apply_date date, contacted boolean, channel string, subscription string, match double, unscored boolean"


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_propensity_outperforms_match_score_on_holdout(spark, large_dir):
    holdout = [
        row
        for row in get_expected_rows("contact_outcomes", large_dir)
        if row["apply_date"] in contacts.SCORED_DAYS
    ]
    scored = {
        row.apply_id: row
        for row in contacts.contact_propensity(spark, large_dir).collect()
    }
    labels = [row["contacted"] for row in holdout]
    assert (
        len(scored) == len(holdout)
        and [scored[row["apply_id"]].contacted for row in holdout] == labels
    )

    predicted = [scored[row["apply_id"]].probability for row in holdout]
    assert compute_roc_auc(predicted, labels) > compute_roc_auc(
        [row["score"] or 0 for row in holdout], labels
    )
    assert np.mean(predicted) == pytest.approx(np.mean(labels), abs=0.03)


def test_scoring_period_contacts_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    sources = Sources(spark, awkward_dir)
    for name in ("applies_src", "plan_history", "dim_origin"):
        sources.table(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    sources.table("contacts_src").where("year(contact_ts) < 2024").write.parquet(
        str(tmp_path / "contacts_src.parquet")
    )
    full_predictions, truncated_predictions = (
        dict(
            contacts.contact_propensity(spark, source_dir)
            .select("apply_id", "probability")
            .collect()
        )
        for source_dir in (awkward_dir, str(tmp_path))
    )
    assert full_predictions and full_predictions == pytest.approx(truncated_predictions)


@pytest.mark.parametrize("rows", [0, 20])
def test_contact_model_scores_without_positive_training_examples(spark, rows):
    def create_examples(channel: str, count: int):
        examples_df = create_df(
            spark,
            [(date(2024, 1, 1), False, channel, "Pro", 0.5, False)] * count,
            EXAMPLES_SCHEMA,
        )
        return contacts.with_categorical_features(examples_df, ["channel"])

    model = contacts.fit_contact_model(
        contacts.aggregate_examples(create_examples("old", rows))
    )
    assert 0 < model.transform(create_examples("new", 1)).first().probability < 0.51


@pytest.mark.usefixtures("as_if_large")
def test_calibration_matches_isotonic_regression(spark, medium_dir):
    labels_by_score = defaultdict(list)
    for row in get_expected_rows("contact_outcomes", medium_dir):
        if row["score"] is not None:
            labels_by_score[row["score"]].append(row["contacted"])
    blocks: list[np.ndarray] = []
    for score in sorted(labels_by_score):
        blocks.append(
            np.array([sum(labels_by_score[score]), len(labels_by_score[score]), 1])
        )
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks[-2:] = [blocks[-2] + blocks[-1]]

    curve = sorted(contacts.score_calibration(spark, medium_dir).collect())
    assert [row[:3] for row in curve] == [
        (score, len(labels), sum(labels))
        for score, labels in sorted(labels_by_score.items())
    ]
    assert [row[3] for row in curve] == pytest.approx(
        [
            positives / n
            for positives, n, num_scores in blocks
            for _ in range(num_scores)
        ]
    )


def generate_tier_examples(
    tier: str, match_scores: range, boost: float = 0.0
) -> list[tuple]:
    """Generate applications whose contact rates follow a known logistic curve, without sampling noise."""
    rows = []
    for match, month, (channel, effect) in product(
        match_scores, [1, 2], [("a", 0), ("b", 0.4)]
    ):
        num_contacted = round(200 / (1 + math.exp(1.5 - 0.5 * match - effect - boost)))
        rows += [
            (date(2024, month, 1), i < num_contacted, channel, tier, match, False)
            for i in range(200)
        ]
    return rows


def test_uplift_recovers_known_effect_and_controls_for_match_score(spark):
    control = generate_tier_examples("Gratuito", range(-3, 4))
    treated = generate_tier_examples("Pro+", range(-3, 4), boost=0.8)
    rows = (
        control
        + treated
        + generate_tier_examples("Pro", range(-3, 4))
        + generate_tier_examples("Pro Básico", range(2, 4))
    )
    result = {
        row.subscription: row
        for row in uplift.tier_uplift(create_df(spark, rows, EXAMPLES_SCHEMA)).collect()
    }

    true_uplift = np.mean([row[1] for row in treated]) - np.mean(
        [row[1] for row in control]
    )
    assert (
        result["Pro+"].uplift == pytest.approx(true_uplift, abs=0.005)
        and result["Pro+"].uplift_low > 0.1
    )
    assert (
        result["Pro Básico"].contact_rate > result["Pro Básico"].free_contact_rate + 0.1
    )
    assert result["Pro Básico"].uplift == pytest.approx(0, abs=0.005)

    # For a tier identical to the free tier, expect the standard error of the difference of two equal stratified samples.
    stratum_rates = np.array([row[1] for row in control]).reshape(-1, 200).mean(axis=1)
    expected_std_error = math.sqrt(
        2 * np.mean(stratum_rates * (1 - stratum_rates)) / len(control)
    )
    assert result["Pro"].std_error == pytest.approx(expected_std_error, rel=0.01)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_attribution_matches_markov_chain_reference(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    transitions = Counter(
        transition
        for journey in _build_journeys(source_dir)
        for transition in pairwise(journey)
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())

    def compute_conversion_probability(removed_channel: str | None) -> float:
        probs = defaultdict(float, won=1.0)
        for _ in range(1000):
            for state in set(outgoing_counts) - {removed_channel}:
                weighted_probs = (
                    count * probs[target]
                    for (source, target), count in transitions.items()
                    if source == state
                )
                probs[state] = sum(weighted_probs) / outgoing_counts[state]
        return probs["start"]

    baseline = compute_conversion_probability(None)
    removal_effects = {
        channel: 1 - compute_conversion_probability(channel) / baseline
        for channel in set(outgoing_counts) - {"start"}
    }
    conversions = sum(
        count for (_, target), count in transitions.items() if target == "won"
    )
    result = {
        channel: metrics
        for channel, *metrics in attribution.channel_journey_attribution(
            spark, source_dir
        ).collect()
    }
    assert result == {
        channel: pytest.approx(
            [
                outgoing_counts[channel],
                effect,
                conversions * effect / sum(removal_effects.values()),
            ]
        )
        for channel, effect in removal_effects.items()
    }


def _build_journeys(source_dir: str) -> list[list[str]]:
    channels = {
        row["origin_id"]: row["report_channel"]
        for row in get_expected_rows("apply_channel_dim", source_dir)
    }
    touchpoints = defaultdict(list)
    contact_times = defaultdict(list)
    for row in get_expected_rows("upsert_applies", source_dir):
        if row["usr_id"] is not None and row["apply_datetime"]:
            channel = channels.get(row["origin_id"], "Indefinido")
            touchpoints[row["usr_id"]].append(
                (row["apply_datetime"], row["apply_id"], channel)
            )
    for row in run_sql(
        "FROM contacts_src WHERE contact_ts IS NOT NULL", source_dir
    ).to_pylist():
        contact_times[row["usr_id"]].append(row["contact_ts"])

    journeys = []
    for user, path in touchpoints.items():
        converted_at = min(
            (ts for ts in contact_times[user] if ts >= min(path)[0]),
            default=datetime.max,
        )
        journey_channels = [
            channel for ts, _, channel in sorted(path) if ts <= converted_at
        ]
        journeys.append(
            [
                "start",
                *journey_channels,
                "lost" if converted_at == datetime.max else "won",
            ]
        )
    return journeys


def test_attribution_assigns_no_credit_without_conversions():
    transitions = {(attribution.START, "a"): 2, ("a", attribution.LOST): 2}
    assert attribution.channel_credits(transitions) == [("a", 2, None, None)]


def test_forecast_outperforms_previous_month_mean(spark, large_dir):
    daily_counts = Counter(
        (row["report_channel"], row["apply_date"])
        for row in get_expected_rows("enrich_applies", large_dir)
    )
    result = forecast.daily_applies_forecast(spark, large_dir).collect()
    assert len(result) == 186 and all(
        row.applies == daily_counts[row.channel, row.apply_date] for row in result
    )

    february_means = {
        row.channel: np.mean(
            [daily_counts[row.channel, day] for day in Month(2024, 2).window()]
        )
        for row in result
    }
    naive_error = sum(abs(row.applies - february_means[row.channel]) for row in result)
    assert sum(abs(row.applies - row.forecast) for row in result) < 0.7 * naive_error


def test_forecast_captures_weekly_seasonality_and_ignores_outages_and_target_month(
    spark,
):
    def get_apply_count(day: date) -> int:
        return 5000 if day.month == 3 else 200 if day.weekday() >= 5 else 1000

    days = [day for day in Month(2024, 3).window(2) if day != date(2024, 2, 20)]
    daily_df = create_df(
        spark,
        [("a", day, get_apply_count(day)) for day in days],
        "channel string, apply_date date, applies bigint",
    )
    empty_calendar_df = create_df(spark, [], "cal_date date, is_holiday boolean")
    for row in forecast.forecast_month(
        daily_df, empty_calendar_df, Month(2024, 3), ["a", "unused"]
    ).collect():
        expected = 200 if row.apply_date.weekday() >= 5 else 1000
        assert row.forecast == pytest.approx(expected if row.channel == "a" else 0)


def test_forecast_trains_on_multi_year_history(spark):
    # Sundays differ from other days only in the first year.
    def get_apply_count(day: date) -> int:
        return 100 if day.year == 2021 and day.weekday() == 6 else 1000

    days = Month(2024, 2).window(37)
    daily_df = create_df(
        spark,
        [("a", day, get_apply_count(day)) for day in days],
        "channel string, apply_date date, applies bigint",
    )
    empty_calendar_df = create_df(spark, [], "cal_date date, is_holiday boolean")
    predictions = dict(
        forecast.forecast_month(daily_df, empty_calendar_df, Month(2024, 3), ["a"])[
            "apply_date", "forecast"
        ].collect()
    )
    assert predictions[date(2024, 3, 3)] < 0.8 * predictions[date(2024, 3, 4)]


def test_segments_are_compact_and_applicant_features_match_reference(spark, medium_dir):
    applies_pdf = pd.DataFrame(get_expected_rows("enrich_applies", medium_dir))
    flagged_pdf = applies_pdf.assign(
        good=applies_pdf.score >= 0.65,
        found=applies_pdf.report_channel == "Busca de Vagas",
    )
    by_user = flagged_pdf.groupby("usr_id")
    features = np.column_stack(
        [
            by_user.size(),
            by_user.apply_date.nunique(),
            by_user.good.mean(),
            by_user.found.mean(),
        ]
    )
    result = np.array(
        collect_sorted_rows(segments.candidate_segments(spark, medium_dir))
    )
    assert result[:, 1:5] == pytest.approx(features)

    points = np.column_stack([np.log(features[:, :2]), features[:, 2:]])
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), result[
        :, 5
    ].astype(int)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("users", [0, 3])
def test_identical_applicants_share_a_segment(spark, users):
    schema = "usr_id bigint, applies bigint, active_days bigint, qualified_share double, search_share double"
    features_df = create_df(
        spark, [(user, 3, 2, 0.1, 0.0) for user in range(users)], schema
    )
    assert [
        row.segment for row in segments.with_segment(features_df, 6, seed=1).collect()
    ] == [0] * users


def test_topics_recover_known_job_categories_despite_crawler_noise(spark):
    categories = [
        ["enfermeiro", "auxiliar farmacia", "tecnico radiologia", "cuidador"],
        ["pedreiro", "auxiliar obras", "pintor", "tecnico edificacoes"],
        ["cozinheiro", "garcom", "auxiliar hotelaria", "padeiro"],
    ]
    rng = random.Random(4)
    searches = [
        ("jobs", user, query)
        for user in range(300)
        for query in rng.sample(categories[user % 3], 3)
    ]
    searches += [
        ("jobs", -1, rng.choice(rng.choice(categories))) for _ in range(450)
    ] + [("cvs", None, "123")]
    topics_df = topics.query_topics(
        create_df(spark, searches, "side string, searcher int, keywords_norm string"),
        3,
        seed=1,
    )
    topic_by_query = dict(topics_df.select("keywords_norm", "topic").collect())
    assert sorted(
        sorted({topic_by_query[query] for query in category}) for category in categories
    ) == [[0], [1], [2]]
    assert topic_by_query["123"] is None


def test_topics_recover_least_searched_category_in_large_vocabulary(spark):
    # Synthetic data: four job categories with 1,100 one-word queries each and decreasing searcher counts.
    rng = random.Random(5)
    searcher_counts = (1500, 1200, 900, 500)
    searches = [
        ("jobs", 10_000 * category + user, f"w{category}x{word}")
        for category, num_users in enumerate(searcher_counts)
        for user in range(num_users)
        for word in rng.sample(range(1100), 12)
    ]
    topics_df = topics.query_topics(
        create_df(spark, searches, "side string, searcher int, keywords_norm string"),
        4,
        seed=1,
    )
    category_topic_counts = Counter(
        (query[1], topic)
        for query, topic in topics_df.select("keywords_norm", "topic").collect()
    )
    assert sum(category_topic_counts.values()) > 4000
    assert len(category_topic_counts) == 4 and {
        topic for _, topic in category_topic_counts
    } == {0, 1, 2, 3}


def test_search_log_topics_group_related_jobs_and_separate_unrelated_jobs(
    spark, large_dir
):
    categories = [
        ["enfermeiro", "fisioterapeuta", "auxiliar laboratorio"],
        ["pedreiro", "pintor", "engenheiro civil"],
        ["cozinheiro", "garcom", "padeiro"],
        ["contador", "auditor fiscal", "analista financeiro"],
        ["auxiliar administrativo", "recepcionista", "secretaria executiva"],
        ["desenvolvedor", "cientista dados", "programador c++"],
    ]
    searches_df = get_searches_with_query(Workspace.open(spark, large_dir))
    topic_by_query = dict(
        topics.query_topics(searches_df, 12, seed=1)
        .select("keywords_norm", "topic")
        .dropna()
        .collect()
    )
    category_topics = [
        {topic_by_query[query] for query in category} for category in categories
    ]
    assert all(len(topic_ids) == 1 for topic_ids in category_topics) and len(
        set.union(*category_topics)
    ) == len(categories)


def test_topics_account_for_every_search(spark, medium_dir):
    expected_pdf = pd.DataFrame(get_expected_rows("keyword_supply_demand", medium_dir))
    totals_df = (
        topics.keyword_topics(spark, medium_dir)
        .groupBy()
        .sum("queries", "job_searches", "cv_searches", "share")
    )
    assert totals_df.first() == pytest.approx(
        (
            len(expected_pdf),
            expected_pdf.job_searches.sum(),
            expected_pdf.cv_searches.sum(),
            1,
        )
    )
