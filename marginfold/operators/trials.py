"""Summaries of hyperparameter search trials across studies.

The trial log has ``study_id``, ``trial_no``, ``c``, ``gamma``, ``fold_scores`` and ``trial_seconds``. Rows with
the same study and trial number are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marginfold.errors import InsufficientDataError
from marginfold.functions.values import threshold_bucket, is_finite
from marginfold.operators.joins import add_running_max
from marginfold.operators.order_statistics import compute_medians, count_values
from marginfold.operators.sampling import N_FOLDS

SCORE_DECIMALS = 9
TRIALS_PER_BLOCK = 1024


def _add_cv_accuracy(trial_log: DataFrame, n_folds: int) -> DataFrame:
    fold_exprs = [f"get(fold_scores, {fold})" for fold in range(n_folds)]
    is_complete = " AND ".join(
        [
            f"size(fold_scores) = {n_folds}",
            *(f"{fold} BETWEEN 0 AND 1" for fold in fold_exprs),
        ]
    )
    mean_expr = f"round(({' + '.join(fold_exprs)}) / {n_folds}, {SCORE_DECIMALS})"
    return trial_log.withColumn(
        "cv_accuracy", F.expr(f"if({is_complete}, {mean_expr}, null)")
    )


def score_trials(trial_log: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Deduplicate trials and add ``cv_accuracy``, which is null unless there is exactly one score in [0, 1] per fold.

    The mean is rounded to nine decimals so that equal means tie regardless of fold order.
    """
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("c", "gamma", "cv_accuracy", "trial_seconds")
    ]
    return (
        _add_cv_accuracy(trial_log, n_folds)
        .groupBy("study_id", "trial_no")
        .agg(*agg_exprs)
    )


def get_best_hyperparameters(trial_log: DataFrame, n_folds: int = N_FOLDS) -> Row:
    """Return ``c`` and ``gamma`` of the best complete trial across all studies; ties go to the earliest."""
    valid_trials = _add_cv_accuracy(trial_log, n_folds).filter(
        "cv_accuracy IS NOT NULL AND nanvl(c, 0) > 0 AND nanvl(gamma, 0) > 0"
    )
    best = (
        valid_trials.orderBy(F.desc("cv_accuracy"), "study_id", "trial_no")
        .select("c", "gamma")
        .first()
    )
    if best is None:
        raise InsufficientDataError(
            "No recorded trial is complete and has positive settings."
        )
    return best


def get_best_trial_per_study(trials: DataFrame) -> DataFrame:
    """Return trial counts, search time and the best trial per study of `score_trials`; ties go to the earliest."""
    sort_key = "nvl2(cv_accuracy, struct(cv_accuracy, -bigint(trial_no)), null)"
    studies = trials.groupBy("study_id").agg(
        F.expr("count(*) AS n_trials"),
        F.expr("count(cv_accuracy) AS n_complete"),
        F.expr("coalesce(sum(nanvl(trial_seconds, 0)), 0) AS search_seconds"),
        F.expr(f"max_by(struct(trial_no, c, gamma, cv_accuracy), {sort_key}) AS best"),
    )
    return studies.select(
        "study_id", "n_trials", "n_complete", "search_seconds", "best.*"
    )


def compute_search_progress(
    trials: DataFrame, trials_per_block: int = TRIALS_PER_BLOCK
) -> DataFrame:
    """Return each complete trial of `score_trials` with its study's running best score and the trial that set it."""
    complete_trials = trials.filter("cv_accuracy IS NOT NULL").select(
        "study_id", "trial_no", "cv_accuracy"
    )
    sort_key = F.expr("struct(cv_accuracy, -bigint(trial_no) AS earliness)")
    block_id = F.expr(f"trial_no DIV {trials_per_block}")
    return add_running_max(
        complete_trials, ["study_id"], "trial_no", sort_key, block_id, "best"
    ).selectExpr(
        *complete_trials.columns,
        "best.cv_accuracy AS best_so_far",
        "int(-best.earliness) AS best_trial_no",
    )


def summarise_scores_by_band(
    trials: DataFrame, c_edges: Sequence[float], gamma_edges: Sequence[float]
) -> DataFrame:
    """Aggregate the output of `score_trials` by c and gamma band into counts and mean, median and best scores."""
    group_keys = ["c_band", "gamma_band"]
    c, gamma = F.col("c"), F.col("gamma")
    banded_trials = trials.filter(
        F.col("cv_accuracy").isNotNull() & is_finite(c) & is_finite(gamma)
    ).select(
        threshold_bucket(c, c_edges).alias("c_band"),
        threshold_bucket(gamma, gamma_edges).alias("gamma_band"),
        "study_id",
        F.col("cv_accuracy").alias("value"),
    )
    band_stats = banded_trials.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_trials"),
        F.expr("count(DISTINCT study_id) AS n_studies"),
        F.expr("avg(value) AS mean_score"),
        F.expr("max(value) AS best_score"),
    )
    return band_stats.join(
        compute_medians(count_values(banded_trials, group_keys), group_keys), group_keys
    ).selectExpr(
        *group_keys,
        "n_trials",
        "n_studies",
        "mean_score",
        "median AS median_score",
        "best_score",
    )
