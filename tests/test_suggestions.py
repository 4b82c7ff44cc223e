"""Tests for job suggestion rules, and for hits in a holdout week compared with a popularity baseline."""

from __future__ import annotations

from datetime import date, datetime

from tests.comparing import collect_sorted_rows, run_sql
from tests.frames import create_df
from vagalake.models.suggestions import job_suggestions, suggest_jobs

POPULAR_HITS_SQL = """
WITH history AS (
    SELECT * FROM applies_src WHERE apply_datetime < '2024-03-01' AND usr_id IS NOT NULL AND vag_id IS NOT NULL
), live AS (
    SELECT DISTINCT vag_id FROM active_jobs_src JOIN dim_date ON date_key = snapshot_date_key
    WHERE cal_date < '2024-03-01' QUALIFY cal_date = max(cal_date) OVER ()
), popular AS (
    SELECT vag_id, count(DISTINCT usr_id) FILTER (apply_datetime >= '2024-02-23') AS applicants
    FROM live LEFT JOIN history USING (vag_id) GROUP BY vag_id
), suggested AS (
    SELECT * FROM (SELECT DISTINCT usr_id FROM history) CROSS JOIN popular ANTI JOIN history USING (usr_id, vag_id)
    QUALIFY row_number() OVER (PARTITION BY usr_id ORDER BY applicants DESC, vag_id) <= 10
)
SELECT count(*) AS suggestions, count(*) FILTER ((usr_id, vag_id) IN (
    SELECT (usr_id, vag_id) FROM applies_src WHERE apply_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-07'
)) AS hits
FROM suggested
"""


def test_suggestions_outperform_popularity_baseline(spark, large_dir):
    baseline = run_sql(POPULAR_HITS_SQL, large_dir).to_pylist()[0]
    actual = job_suggestions(spark, large_dir).toPandas()
    assert (
        len(actual)
        == len(actual.drop_duplicates(["usr_id", "vag_id"]))
        == baseline["suggestions"]
    )
    assert actual.applied.sum() >= 1.5 * baseline["hits"] > 0


def test_suggests_only_active_ads_not_yet_applied_to_up_to_limit(spark):
    pairs = [(1, ad) for ad in range(5)] + [
        (2, 4),
        (2, 4),
        (2, 99),
        (None, 5),
        (3, None),
    ]
    rows = [(*pair, datetime(2024, 2, 28)) for pair in pairs]
    applies = create_df(
        spark, rows, "usr_id long, vag_id long, apply_datetime timestamp_ntz"
    )
    actual = collect_sorted_rows(
        suggest_jobs(applies, spark.range(7).toDF("vag_id"), date(2024, 3, 1), 3)
    )
    assert actual == [(1, 5, 1), (1, 6, 2), (2, 0, 1), (2, 1, 2), (2, 2, 3)]


def test_empty_tables_give_no_suggestions(spark, empty_dir):
    assert job_suggestions(spark, empty_dir).isEmpty()
