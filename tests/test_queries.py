"""Compare every query that has an exact result with its SQL spec, on three sets of source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_spec
from vagalake.catalog import find_queries, takes
from vagalake.days import ALL_DAYS
from vagalake.plans.workspace import RECIPES, Workspace
from vagalake.specs import find_spec_files

QUERIES = {
    name: query for name, query in find_queries().items() if name in find_spec_files()
}

# The results of these queries depend on existing lake state, so they only run against a fresh lake.
QUERIES_REQUIRING_FRESH_LAKE = {
    "run_monthly_refresh",
    "run_month_reload",
    "partition_status",
    "erase_candidates",
    "evolve_filter_columns",
}

CASES = [(scenario, name) for scenario in ("awkward", "empty") for name in QUERIES]
CASES += [
    ("stored", name) for name in QUERIES if name not in QUERIES_REQUIRING_FRESH_LAKE
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir, medium_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each one leaves most cores idle, and yield their futures.

    Edge-case and empty tables are queried directly. Regular tables are loaded into a lake first, as in production.
    """
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    lake_dir = str(tmp_path_factory.mktemp("lake"))

    def compare_with_spec(scenario: str, name: str) -> None:
        query = QUERIES[name]
        source_dir = {"awkward": awkward_dir, "empty": empty_dir, "stored": medium_dir}[
            scenario
        ]
        use_lake = scenario == "stored" and takes(query, "lake_dir")
        assert_matches_spec(
            query(spark, source_dir, **({"lake_dir": lake_dir} if use_lake else {})),
            name,
            source_dir,
        )

    if any(scenario == "stored" for scenario, _ in selected_cases):
        Workspace.open(spark, medium_dir, lake_dir).load_layers(
            dict.fromkeys(RECIPES, ALL_DAYS)
        )
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare_with_spec, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_spec(comparisons, case):
    comparisons[case].result()
