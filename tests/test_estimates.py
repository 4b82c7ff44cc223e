"""Tests for sketch error bounds, checked against exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

from tests.comparing import collect_sorted_rows, run_sql, get_expected_rows
from vagalake.analytics import estimates
from vagalake.days import Days
from vagalake.settings import REPORT_MONTH, REPORT_WINDOW
from vagalake.sources.tables import Sources


def test_active_applicant_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    channels = {
        row["origin_id"]: row["report_channel"]
        for row in get_expected_rows("apply_channel_dim", awkward_dir)
    }
    applies_sql = "SELECT *, apply_datetime::DATE AS day FROM applies_src WHERE day IS NOT NULL AND usr_id IS NOT NULL"
    report_days = REPORT_MONTH.window(*REPORT_WINDOW)
    users = defaultdict(list)
    for row in run_sql(applies_sql, awkward_dir).to_pylist():
        for window_days in (1, 7, 28):
            for window_end in (
                Days.between(row["day"], row["day"] + timedelta(window_days - 1))
                & report_days
            ):
                users[
                    channels.get(row["origin_id"], "Indefinido"),
                    window_end,
                    window_days,
                ].append(row["usr_id"])
                users["Total", window_end, window_days].append(row["usr_id"])
    expected = sorted((*key, len(ids), len(set(ids))) for key, ids in users.items())
    assert (
        collect_sorted_rows(estimates.approx_active_applicants(spark, awkward_dir))
        == expected
    )


def test_high_cardinality_estimates_are_within_five_percent_and_ignore_duplicates(
    spark, awkward_dir
):
    timestamp_expr = (
        "timestampadd(DAY, id div 30000, TIMESTAMP_NTZ'2024-01-01') AS apply_datetime"
    )
    applies_df = spark.range(7 * 30_000).selectExpr(
        "id AS usr_id", timestamp_expr, "-1L AS origin_id"
    )
    report_days = Days.of([date(2024, 1, 7)])
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimates.estimate_rolling_applicants(
                estimates.build_daily_applicant_sketches(
                    df, Sources(spark, awkward_dir).table("dim_origin")
                ),
                report_days,
                [1, 7],
            ).select("window_days", "applicants")
        )
        for df in (
            applies_df,
            applies_df.union(applies_df.sample(0.5, seed=1)).repartition(5),
        )
    )
    assert baseline == with_duplicates
    assert all(
        abs(applicants / (30_000 * window_days) - 1) < 0.05
        for window_days, applicants in baseline
    )


def test_frequent_keywords(spark, medium_dir):
    exact_rows = get_expected_rows("keyword_supply_demand", medium_dir)
    estimated_rows = estimates.approx_frequent_keywords(spark, medium_dir).collect()
    for side, column in (("jobs", "job_searches"), ("cvs", "cv_searches")):
        exact_counts = {row["keywords_norm"]: row[column] for row in exact_rows}
        _assert_frequency_estimates(
            [row for row in estimated_rows if row.side == side], exact_counts
        )


def test_finds_frequent_keywords_when_long_tail_exceeds_sketch_capacity(spark):
    keywords_expr = "if(id % 4 = 0, concat('head ', int(sqrt(id / 40))), concat('tail ', id)) AS keywords_norm"
    searches_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'jobs' AS side", keywords_expr
    )
    exact_counts = dict(searches_df.groupBy("keywords_norm").count().collect())
    _assert_frequency_estimates(
        estimates.estimate_frequent_queries(searches_df, 0.0045).collect(), exact_counts
    )


def _assert_frequency_estimates(
    estimated_rows: list, exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    heavy_hitters = {
        query for query, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {
        row.keywords_norm for row in estimated_rows
    }
    for row in estimated_rows:
        assert row.total_searches == total
        assert exact_counts[row.keywords_norm] >= 0.004 * total
        assert abs(row.searches - exact_counts[row.keywords_norm]) <= 0.001 * total


def test_score_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    scores = defaultdict(list)
    for row in get_expected_rows("enrich_applies", large_dir):
        if row["score"] is not None:
            scores[
                row["report_channel"] or "Indefinido", row["apply_date"].replace(day=1)
            ].append(row["score"])
    result = estimates.approx_score_quantiles(spark, large_dir).collect()
    assert len(result) == len(scores)
    for row in result:
        sorted_scores = sorted(scores[row.channel, row.month_start])
        assert row.scored == len(sorted_scores)
        for name, quantile in estimates.SCORE_QUANTILES.items():
            min_rank = bisect_left(sorted_scores, row[name]) + 1
            max_rank = bisect_right(sorted_scores, row[name])
            tolerance = 0.01 * row.scored + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.scored
                <= max_rank + tolerance
            )
