"""Recommendations of active jobs for each candidate, used as a baseline for the suggestion channels.

Jobs are clustered into categories by shared applicants. A job's score for a candidate is its time-decayed popularity
times the candidate's affinity for its category. All candidates therefore rank the jobs within a category the same
way, so the top ten come from the top of a few ranked lists, which avoids a cross join of candidates and jobs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.days import Days
from vagalake.functions.values import is_true
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import top_per_key, with_running_totals
from vagalake.operators.spectral import spectral_groups
from vagalake.plans.merge import CANDIDATE_JOB_KEYS
from vagalake.plans.workspace import Workspace
from vagalake.session import write_scratch
from vagalake.settings import REPORT_MONTH
from vagalake.sources.datasets import RAW_ACTIVE_JOBS

NUM_SUGGESTIONS = 10
TEST_DAYS = 7
NUM_JOB_CATEGORIES = 16
SEED = 11
# Half-life of an application's weight, and a base popularity so that jobs without applications still score above 0.
HALF_LIFE_DAYS, LEAST_PULL = 4, 0.25
# Base weight of a category the candidate has never applied in. Each application in a category adds 1.
UNOBSERVED_WEIGHT = 0.1
# Sentinel category for the global ranking of active jobs, which is used for every candidate.
ANY_JOB_CATEGORY = -1


def job_suggestions(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = REPORT_MONTH.first,
    num_suggestions: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Suggest active jobs to past applicants using data before ``cutoff``, and flag those applied to the next week."""
    workspace = Workspace.open(spark, source_dir)
    training_days = Days.of([cutoff - timedelta(days=1)]).and_all_before()
    snapshots_df = workspace.read(RAW_ACTIVE_JOBS, training_days)
    latest_date = snapshots_df.agg(F.max("job_active_date")).first()[0]
    active_jobs_df = snapshots_df.filter(
        F.col("job_active_date") == F.lit(latest_date)
    ).select("vag_id")
    suggestions_df = suggest_jobs(
        workspace.sources.timed("applies_src", "apply_datetime", training_days),
        active_jobs_df,
        cutoff,
        num_suggestions,
    )

    holdout_df = workspace.sources.timed(
        "applies_src", "apply_datetime", Days.of([cutoff]).widened(after=TEST_DAYS - 1)
    )
    applied_df = holdout_df.select(
        *CANDIDATE_JOB_KEYS, F.lit(True).alias("applied")
    ).distinct()
    labelled_df = suggestions_df.join(applied_df, CANDIDATE_JOB_KEYS, "left")
    return labelled_df.select(
        "usr_id", "place", "vag_id", is_true(F.col("applied")).alias("applied")
    )


def suggest_jobs(
    applies_df: DataFrame,
    active_jobs_df: DataFrame,
    as_of_date: date,
    num_suggestions: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return the top active jobs (``vag_id``) that each applicant (``usr_id``) has not yet applied to.

    ``place`` is a 1-based rank, with ties broken by the lower id. Each ranked list is over-fetched by the number of
    its jobs the candidate has applied to, so even heavy users get a full set as long as enough jobs remain.
    """
    grouped_applies = applies_df.dropna(subset=CANDIDATE_JOB_KEYS).groupBy(
        *CANDIDATE_JOB_KEYS
    )
    history_df = write_scratch(
        grouped_applies.agg(F.max("apply_datetime").alias("at")), "history"
    )
    categories_df = spectral_groups(
        history_df.select("usr_id", "vag_id").toDF("basket", "item"),
        NUM_JOB_CATEGORIES,
        SEED,
    )
    categories_df = write_scratch(
        categories_df.select("item", "group").toDF("vag_id", "line"), "lines"
    )
    list_id = F.explode(
        F.array_compact(F.array(F.lit(ANY_JOB_CATEGORY), "line"))
    ).alias("list")

    age_days = F.date_diff(F.lit(as_of_date), F.to_date("at"))
    popularity_df = history_df.groupBy("vag_id").agg(
        F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("pull")
    )
    jobs_df = (
        active_jobs_df.distinct()
        .join(popularity_df, "vag_id", "left")
        .join(categories_df, "vag_id", "left")
    )
    jobs_df = jobs_df.select(
        "vag_id", F.round(F.zeroifnull("pull") + LEAST_PULL, 9).alias("pull"), list_id
    )
    jobs_df = jobs_df.withColumn("order", -F.col("pull"))
    ranked_df = with_running_totals(
        jobs_df, ["list"], ["order", "vag_id"], {"ads": F.lit(1)}
    )

    applied_df = lookup_join(history_df, categories_df, ["vag_id"]).select(
        *CANDIDATE_JOB_KEYS, list_id
    )
    applied_df = lookup_join(
        applied_df,
        active_jobs_df.distinct().withColumn("is_live", F.lit(True)),
        ["vag_id"],
    )
    affinity_df = applied_df.groupBy("usr_id", "list").agg(
        F.count("*").alias("applies"), F.count("is_live").alias("taken")
    )
    weight = UNOBSERVED_WEIGHT + F.when(
        F.col("list") != ANY_JOB_CATEGORY, F.col("applies")
    ).otherwise(0)
    top_ranks = F.explode(F.sequence(F.lit(1), F.col("taken") + num_suggestions)).alias(
        "running_ads"
    )
    user_ranks_df = affinity_df.select(
        "usr_id", "list", weight.alias("weight"), top_ranks
    )
    retrieved_df = lookup_join(
        user_ranks_df, ranked_df, ["list", "running_ads"], "inner"
    )
    scored_df = retrieved_df.groupBy(*CANDIDATE_JOB_KEYS).agg(
        F.max(F.col("weight") * F.col("pull")).alias("score")
    )
    not_applied_df = scored_df.join(history_df, CANDIDATE_JOB_KEYS, "left_anti")
    return top_per_key(
        not_applied_df,
        ["usr_id"],
        [F.desc("score"), "vag_id"],
        num_suggestions,
        "place",
    ).drop("score")
