"""Test the operators against brute-force references on skewed random data (a third or more of rows share one key)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.frames import get_executed_plan, create_df
from vagalake.days import Days
from vagalake.operators.graphs import bipartite_rank, connected_components
from vagalake.operators.intervals import (
    compact_periods,
    daily_counts,
    merge_sessions,
    resolve_overlaps,
)
from vagalake.operators.joins import asof_join, lookup_join, with_followed_flag
from vagalake.operators.ordered import (
    exact_quantiles,
    first_per_key,
    with_greatest_before,
    with_previous,
    with_running_totals,
)
from vagalake.operators.similarity import (
    rank_by_frequency,
    candidate_pairs,
    common_element_keys,
    one_edit_links,
    similar_sets,
)
from vagalake.operators.summaries import (
    count_with_ids,
    fill_missing_days,
    hide_small_share_labels,
    build_share_table,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

START = datetime(2023, 9, 30, 20)
KEYS = [0, 0, 0, 0, 1, 2, 3, 4, None]


@pytest.fixture
def chance():
    return random.Random(7)


def moment(rng: random.Random, steps: int = 60) -> datetime:
    return START + timedelta(
        minutes=10 * rng.randrange(steps), microseconds=rng.choice([0, 0, 1])
    )


def test_lookup_join_splits_skewed_key_when_lookup_is_aggregated_by_join_key(spark):
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = (
        lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("load"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_preceding_max_propagates_across_range_partitions(spark, chance):
    rows = [
        (
            chance.choice(KEYS),
            position,
            chance.choice([None, chance.randrange(position + 9)]),
        )
        for position in range(300)
    ]
    expected = [
        max(
            (
                value
                for other_key, _, value in rows[:position]
                if other_key == key and value is not None
            ),
            default=None,
        )
        for key, position, _ in rows
    ]
    df = create_df(spark, rows, "key int, place int, value int")
    result_df = with_greatest_before(df, ["key"], ["place"], F.col("value"), "greatest")
    assert collect_sorted_rows(result_df.select("place", "greatest")) == list(
        enumerate(expected)
    )


def test_first_per_key_deduplicates_before_shuffle(spark):
    result_df = first_per_key(
        spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
    )
    assert "Partial" in get_executed_plan(result_df).split("Exchange")[1]
    assert collect_sorted_rows(result_df) == [(0, 98), (1, 99)]


def test_previous_values_and_running_totals_match_window_functions(spark, chance):
    rows = [
        (chance.choice(KEYS), position, chance.choice([None] * 30 + [position]))
        for position in range(400)
    ]
    df = create_df(spark, rows, "key int, place int, value int")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )

    previous_df = with_previous(df, ["key"], ["place"], F.col("value"), "previous")
    assert collect_sorted_rows(previous_df) == collect_sorted_rows(
        df.select("*", F.last("value", ignorenulls=True).over(preceding_window))
    )
    totals_df = with_running_totals(df, ["key"], ["place"], {"places": F.col("place")})
    sum_expr = F.sum("place")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.select(
            "*", sum_expr.over(key_window.orderBy("place")), sum_expr.over(key_window)
        )
    )


def test_exact_quantiles(spark, chance):
    rows = [
        (chance.choice(KEYS), chance.choice([None, 1.0, chance.random()]))
        for _ in range(500)
    ]
    rows += [(8, 0.5), (9, None)]
    result_df = exact_quantiles(
        create_df(spark, rows, "key int, value double"),
        ["key"],
        "value",
        {"a": 0.5, "b": 0.9},
    )
    assert result_df.count() == len({key for key, _ in rows})
    for key, _, count, *quantiles in result_df.collect():
        non_null_values = [
            value for other_key, value in rows if other_key == key and value is not None
        ]
        assert count == len(non_null_values)
        assert quantiles == (
            pytest.approx(np.quantile(non_null_values, [0.5, 0.9]))
            if non_null_values
            else [None, None]
        )


@pytest.mark.parametrize("most_blocks", [100, 0])
@pytest.mark.parametrize("time_type", ["timestamp_ntz", "date"])
def test_asof_join(spark, chance, monkeypatch, time_type, most_blocks):
    monkeypatch.setattr("vagalake.operators.bloom.MAX_BLOCKS", most_blocks)

    def generate_time():
        return (
            moment(chance)
            if time_type == "timestamp_ntz"
            else moment(chance, 3000).date()
        )

    left = [(chance.choice(KEYS), generate_time(), left_id) for left_id in range(200)]
    right = [
        (chance.choice(KEYS), generate_time(), right_id) for right_id in range(120)
    ]
    expected = [
        (key, left_ts, left_id, *max(matches))
        for key, left_ts, left_id in left
        if (
            matches := [
                (right_ts, right_id)
                for right_key, right_ts, right_id in right
                if key is not None and key == right_key and right_ts <= left_ts
            ]
        )
    ]
    joined_df = asof_join(
        create_df(spark, left, f"key int, asked {time_type}, number int"),
        create_df(spark, right, f"key int, at {time_type}, offer int"),
        ["key"],
        "asked",
        "at",
        prefer=[F.desc("offer")],
    )
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_followed_flag_window_bounds_are_inclusive(spark, chance):
    max_delay = timedelta(minutes=30)
    events = [
        (chance.choice(KEYS), moment(chance), event_id) for event_id in range(400)
    ]
    outcomes = [(chance.choice(KEYS), moment(chance)) for _ in range(40)]
    flagged_df = with_followed_flag(
        create_df(spark, events, "key int, at timestamp_ntz, number int"),
        create_df(spark, outcomes, "key int, then timestamp_ntz"),
        ["key"],
        "at",
        "then",
        max_delay,
        "followed",
    )
    assert collect_sorted_rows(flagged_df.select("number", "followed")) == [
        (
            event_id,
            any(
                key is not None
                and key == outcome_key
                and ts <= outcome_ts <= ts + max_delay
                for outcome_key, outcome_ts in outcomes
            ),
        )
        for key, ts, event_id in events
    ]


def test_daily_counts_of_resolved_overlaps_match_per_day_reference(spark, chance):
    def generate_date() -> date:
        return date(2024, 1, 1) + timedelta(chance.randrange(40))

    periods = [
        (
            chance.choice(KEYS[:-1]),
            generate_date(),
            generate_date(),
            chance.randrange(5),
        )
        for _ in range(60)
    ]
    max_ranks: dict[tuple, int] = {}
    for key, start, end, rank in periods:
        for day in (start + timedelta(offset) for offset in range((end - start).days)):
            max_ranks[key, day] = max(rank, max_ranks.get((key, day), rank))
    expected = Counter((rank, day) for (_, day), rank in max_ranks.items())

    periods_df = create_df(
        spark, periods, "key int, from_day date, until_day date, rank int"
    )
    counts_df = daily_counts(
        resolve_overlaps(periods_df, ["key"], ["rank"]), ["rank"], "day", "n"
    )
    assert {(rank, day): n for rank, day, n in counts_df.collect()} == expected


def test_compact_periods_reduces_all_periods_in_a_year_to_a_few_per_day(spark):
    start_expr = "DATE'2024-01-01' + int(id div 366) AS from_day"
    end_expr = "DATE'2024-01-01' + int(id % 366) AS until_day"
    periods_df = spark.range(366**2).selectExpr(
        "0 AS key", start_expr, end_expr, "id AS rank"
    )
    assert compact_periods(periods_df, ["key"], ["rank"]).count() < 10 * 366


def test_full_and_incremental_session_merges_match(spark, chance):
    gap = timedelta(minutes=30)
    events = [(chance.choice(KEYS[:-1]), moment(chance, 200)) for _ in range(250)]
    expected: list[list] = []
    for key, ts in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])

    schema = (
        "key int, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
    )
    single_event_sessions = [(key, ts, ts, 1) for key, ts in events]
    first_batch_df = create_df(spark, single_event_sessions[:150], schema)
    second_batch_df = create_df(spark, single_event_sessions[150:], schema)
    for sessions_df in (
        first_batch_df.union(second_batch_df),
        merge_sessions(first_batch_df, ["key"], gap, ["events"]).union(second_batch_df),
    ):
        assert collect_sorted_rows(
            merge_sessions(sessions_df, ["key"], gap, ["events"])
        ) == list(map(tuple, expected))


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_on_long_chain_star_and_random_edges(spark, chance):
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1000 + leaf) for leaf in range(1, 150)
    ]
    edges += [
        (chance.randrange(2000, 2100), chance.randrange(2000, 2100)) for _ in range(50)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def test_one_edit_links_yield_same_components_as_pairwise_comparison(spark, chance):
    texts = {
        "".join(chance.choices("ab c", k=chance.randrange(4, 8))) for _ in range(250)
    }

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs = [
        pair
        for pair in combinations(sorted(texts, key=len), 2)
        if is_one_edit_apart(*pair)
    ]
    links_df = one_edit_links(
        create_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    assert reference_connected_components(
        links_df.collect()
    ) == reference_connected_components(pairs)


@pytest.mark.parametrize("iterations", [0, 3])
def test_bipartite_rank(spark, chance, iterations):
    edges = {(chance.choice(KEYS[:-1]), chance.randrange(20)) for _ in range(60)}
    adjacency = defaultdict(list)
    for job, user in edges:
        adjacency["job", job].append(("user", user))
        adjacency["user", user].append(("job", job))
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            node: rank / len(adjacency[node]) for node, rank in ranks.items()
        }
        ranks = {
            node: 0.2 + 0.8 * sum(contributions[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }

    result_df = bipartite_rank(
        create_df(spark, edges, "job int, user int"),
        "job",
        "user",
        iterations,
        damping=0.8,
    )
    expected = {node: rank for (side, node), rank in ranks.items() if side == "job"}
    assert {job: rank for job, _, rank in result_df.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("threshold", "sets_per_block"), [(0.2, 1000), (0.5, 1000), (0.2, 3)]
)
def test_similar_sets_finds_all_matching_pairs(
    spark, chance, monkeypatch, threshold, sets_per_block
):
    monkeypatch.setattr("vagalake.operators.similarity.SETS_PER_BLOCK", sets_per_block)
    sets = {
        set_id: {0, *chance.choices(range(30), k=chance.randrange(1, 14))}
        for set_id in range(80)
    }
    sets[99] = set(range(60))
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    members = [
        (set_id, element)
        for set_id, elements in sets.items()
        for element in [*elements, 0, None]
    ]
    assert (
        collect_sorted_rows(
            similar_sets(
                create_df(spark, members, "id int, item int"),
                "id",
                "item",
                threshold,
                3,
            )
        )
        == expected
    )


def test_many_frequent_elements_generate_few_candidate_pairs(spark, chance):
    sets = [set(chance.sample(range(300), 20)) for _ in range(600)]
    members_df = create_df(
        spark,
        [
            (set_id, element)
            for set_id, elements in enumerate(sets)
            for element in elements
        ],
        "id int, element int",
    )
    overlaps = [len(a & b) for a, b in combinations(sets, 2)]
    candidate_count = candidate_pairs(rank_by_frequency(members_df, 5), 0.2).count()
    assert (
        sum(overlap >= 7 for overlap in overlaps)
        <= candidate_count
        < 0.02 * sum(overlap > 0 for overlap in overlaps)
    )


def create_set_members_df(spark, sets: list[set[int]]):
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    return create_df(spark, members, "id int, element int")


def reference_similar_pairs(
    sets: list[set[int]], threshold: float, min_size: int
) -> list[tuple]:
    return [
        (id_a, id_b, len(a & b), similarity)
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size
        and (similarity := len(a & b) / len(a | b)) >= threshold
    ]


@pytest.mark.parametrize(
    ("rare_sets", "threshold", "min_size"),
    [(1, 0.2, 1), (1, 0.5, 2), (6, 0.2, 5), (6, 0.05, 1)],
)
def test_similar_sets_matches_any_set_size_via_frequent_elements(
    spark, chance, monkeypatch, rare_sets, threshold, min_size
):
    monkeypatch.setattr("vagalake.operators.similarity.RARE_SETS", rare_sets)
    monkeypatch.setattr("vagalake.operators.similarity.SETS_PER_BLOCK", 5)
    sizes = [chance.choice([1, 2, 3, 5, 6, 11, 26, 50, 130]) for _ in range(120)]
    sets = [
        set(chance.sample(range(size * chance.choice([1, 3, 9])), size))
        for size in sizes
    ]
    result_df = similar_sets(
        create_set_members_df(spark, sets), "id", "element", threshold, min_size
    )
    assert collect_sorted_rows(result_df) == reference_similar_pairs(
        sets, threshold, min_size
    )


def test_blocking_keys_pair_only_sets_sharing_two_frequent_elements(spark, chance):
    unique_elements = [
        set(range(100 + 3 * set_id, 103 + 3 * set_id)) for set_id in range(1500)
    ]
    sets = [
        elements | {0 if set_id % 3 == 0 else chance.randrange(1, 20)}
        for set_id, elements in enumerate(unique_elements)
    ]
    sets = [elements | {chance.randrange(20, 40)} for elements in sets]
    members_df = create_set_members_df(spark, sets)
    expected = reference_similar_pairs(sets, 0.2, 5)
    key_counts_df = (
        common_element_keys(rank_by_frequency(members_df, 5), 0.2, 5)
        .groupBy("key")
        .count()
    )
    assert key_counts_df.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[
        0
    ] == len(expected)
    assert (
        collect_sorted_rows(similar_sets(members_df, "id", "element", 0.2, 5))
        == expected
    )


def test_blocking_key_count_grows_linearly_with_set_size(spark, monkeypatch):
    monkeypatch.setattr("vagalake.operators.similarity.RARE_SETS", 1)
    keys_df = common_element_keys(
        rank_by_frequency(create_set_members_df(spark, [set(range(5000))] * 2), 5),
        0.2,
        5,
    )
    assert 0 < keys_df.filter(F.col("id") == 0).count() < 5000 / 0.2


def test_candidate_pairs_excludes_large_sets_sharing_few_rare_elements(spark, chance):
    sets = [set(chance.sample(range(40_000), 1500)) for _ in range(30)]
    assert candidate_pairs(
        rank_by_frequency(create_set_members_df(spark, sets), 5), 0.2, 5
    ).isEmpty()


def test_null_id_counts_as_one_distinct_id(spark):
    df = create_df(spark, [("a", 1), ("a", 1), ("a", None)], "kind string, id int")
    assert collect_sorted_rows(count_with_ids(df, ["kind"], "rows", "id")) == [
        ("a", 3, 2, 1.5)
    ]


def test_fill_missing_days_fills_only_days_without_rows(spark):
    schema = "kind string, year int, month int, day int, n int"
    summary_df = create_df(spark, [("a", 2024, 1, 1, 5), (None, 2024, 1, 2, 7)], schema)
    days = Days.between(date(2024, 1, 1), date(2024, 1, 3))
    filled_df = fill_missing_days(summary_df, ["kind"], days)
    assert collect_sorted_rows(filled_df.select("day", "kind", "n")) == [
        (1, "a", 5),
        (2, None, 7),
        (3, "a", 0),
        (3, None, 0),
    ]
    assert collect_sorted_rows(
        fill_missing_days(summary_df.drop("kind"), [], days).select("day", "n")
    ) == [(1, 5), (2, 7), (3, 0)]
    assert fill_missing_days(summary_df.limit(0), ["kind"], days).isEmpty()


def test_labels_are_hidden_for_small_and_null_shares(spark):
    rows = [(1, "a", 941), (1, "b", 30), (1, None, 29), (2, "a", 0)]
    shares_df = hide_small_share_labels(
        build_share_table(
            create_df(spark, rows, "bar int, kind string, n int"), "n", "kind", ["bar"]
        )
    )
    assert collect_sorted_rows(shares_df) == [
        (1, "Indefinido", 29, 0.029, 1000, None, None, "1.0K"),
        (1, "a", 941, 0.941, 1000, "94.1%", "941.0", "1.0K"),
        (1, "b", 30, 0.03, 1000, "3%", "30.0", "1.0K"),
        (2, "a", 0, None, 0, None, None, "0.0"),
    ]
