"""Compare request log extracts with their SQL specs on bodies that are valid JSON with an unexpected structure."""

from __future__ import annotations

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_spec
from vagalake.plans.workspace import Workspace
from vagalake.sources import datasets

# Synthetic modifications: a (regex pattern, replacement) pair for each column.
INVALID_ENTRIES_REPLACEMENT = (
    r'("(?:cvs|positions|errors|subscriptions)": \[)\{',
    r'\1 5, "x", [{"id": 1}], {',
)
REPLACEMENTS_BY_COLUMN = {
    "request_body": INVALID_ENTRIES_REPLACEMENT,
    "response_body_custom": INVALID_ENTRIES_REPLACEMENT,
    "x_solr_numresults": (": ", ":"),
}


@pytest.fixture(scope="module")
def reshaped_dir(awkward_dir, tmp_path_factory) -> str:
    output_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("reshaped") / "tables"
    )
    logs = pq.read_table(output_dir / "request_logs.parquet")
    for column_name, substitution in REPLACEMENTS_BY_COLUMN.items():
        modified_column = pc.replace_substring_regex(logs[column_name], *substitution)
        assert modified_column != logs[column_name]
        logs = logs.set_column(
            logs.column_names.index(column_name), column_name, modified_column
        )
    pq.write_table(logs, output_dir / "request_logs.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("dataset", "statement"),
    [
        (datasets.RAW_JOB_SEARCHES, "extract_job_searches"),
        (datasets.RAW_CV_SEARCHES, "extract_cv_searches"),
        (datasets.RAW_STANDOUT, "extract_standout"),
    ],
    ids=str,
)
def test_extract_preserves_all_parseable_values(
    spark, reshaped_dir, dataset, statement
):
    assert_matches_spec(
        Workspace.open(spark, reshaped_dir).read(dataset), statement, reshaped_dir
    )
