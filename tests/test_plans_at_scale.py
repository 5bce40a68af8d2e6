"""Physical plans have the properties needed to scale to large, skewed tables."""

import re

import pytest

from marginfold.plans import features, runs, scoring, splits, studies
from tests.helpers import get_physical_plan, settings


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "job", [features.standard_scale, features.one_hot_encode, splits.stratified_folds]
)
def test_preprocessing_avoids_shuffles_and_python_udfs_and_prunes_text_columns(
    spark, small_dir, job
):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert not get_scanned_columns(plan) & {"full_name", "cabin"}


def test_run_accuracy_uses_predicate_pushdown_and_partial_aggregation(spark, small_dir):
    pre_shuffle_plan = get_physical_plan(runs.run_accuracy(spark, small_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert "partial_max_by" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(actual), IsNotNull(predicted)]" in pre_shuffle_plan
    )


def test_trials_per_study_are_limited_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(studies.propose_next_trials(spark, small_dir)),
    )


@pytest.mark.parametrize("job, n_tables", [(studies.search_progress, 1)])
def test_two_stage_operators_scan_each_table_once(spark, small_dir, job, n_tables):
    result = job(spark, small_dir)
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan")
        == n_tables
    )


def test_nearest_vectors_are_ranked_without_window_join_or_sort(spark, small_dir):
    plan = get_physical_plan(scoring.nearest_support_vectors(spark, small_dir))
    assert (
        not re.search("Window|Join|Sort ", plan) and plan.count("ArrowEvalPython") == 1
    )
