"""Evaluation metrics for past model runs, computed from their logged holdout predictions.

Entries with a null actual or predicted class are dropped. The log is deduplicated to the latest entry per run
and passenger, so duplicates and retries are not double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.functions.csv_text import DECIMAL, matches
from marginfold.operators import metrics
from marginfold.operators.joins import grid_join, lookup_join
from marginfold.operators.reshape import cast_to_strings, melt
from marginfold.operators.versions import get_latest_per_key
from marginfold.passengers import (
    KEY,
    LOG_ORDER,
    MODEL_RUNS,
    PREDICTION_LOG,
    COLUMN_ROLES,
)
from marginfold.plans.inputs import fit_transform_cleaner, read_valid_labelled
from marginfold.plans.studies import best_trials
from marginfold.runtime import cached, materialize
from marginfold.sources.outputs import Outputs

SEGMENT_COLUMNS = (
    *COLUMN_ROLES.categories,
    *(bins.output for bins in COLUMN_ROLES.bins),
)


def _read_latest_log_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    log_df = PREDICTION_LOG.read(spark, input_dir).filter(
        "actual IS NOT NULL AND predicted IS NOT NULL"
    )
    return get_latest_per_key(log_df, ["run_id", KEY], LOG_ORDER)


def run_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the holdout accuracy of every logged run."""
    return metrics.accuracy(_read_latest_log_entries(spark, input_dir), ["run_id"])


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of every logged run, including zero-count cells."""
    return metrics.confusion_matrix(
        _read_latest_log_entries(spark, input_dir), ["run_id"]
    )


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and averages, for every logged run."""
    return metrics.classification_report(
        _read_latest_log_entries(spark, input_dir), ["run_id"]
    )


def accuracy_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each run's accuracy by cleaned category and age group, for error analysis.

    Entries for unknown or invalid passengers are excluded.
    """
    passengers_df = fit_transform_cleaner(read_valid_labelled(spark, input_dir)).select(
        KEY, *SEGMENT_COLUMNS
    )
    lookup_df = passengers_df.withColumn("known", F.lit(True))
    entries_df = lookup_join(
        materialize(_read_latest_log_entries(spark, input_dir)),
        lookup_df,
        [KEY],
        ["run_id"],
    ).filter("known")
    segments_df = entries_df.select(
        "run_id",
        "actual",
        "predicted",
        melt(cast_to_strings(SEGMENT_COLUMNS), value="segment"),
    )
    return metrics.accuracy(segments_df, ["run_id", "column_name", "segment"])


def run_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all recorded runs by hyperparameters, holdout and cross-validation accuracy, and fit time.

    Only tuned runs have a cross-validation accuracy, taken from their study's best trial. Writes ``comparison``.
    """
    holdout_accuracy_df = run_accuracy(spark, input_dir).selectExpr(
        "run_id", "accuracy AS holdout_accuracy"
    )
    gamma_text = F.col("gamma_text")
    with cached(
        best_trials(spark, input_dir).select("study_id", "cv_accuracy")
    ) as best_trials_df:
        runs_df = lookup_join(
            MODEL_RUNS.read(spark, input_dir), best_trials_df, ["study_id"], ["run_id"]
        )
        comparison_df = runs_df.join(holdout_accuracy_df, "run_id", "left").select(
            "run_id",
            "model_kind",
            "kernel",
            "c",
            F.when(gamma_text == "scale", "scale")
            .otherwise("fixed")
            .alias("gamma_mode"),
            F.when(matches(gamma_text, DECIMAL), gamma_text.cast("double")).alias(
                "gamma"
            ),
            "holdout_accuracy",
            F.when(F.col("model_kind") == "tuned", F.col("cv_accuracy")).alias(
                "cv_accuracy"
            ),
            "fit_seconds",
        )
        return Outputs(spark, output_dir)["comparison"].replace(comparison_df)


def tuning_gain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the errors that tuning fixed and introduced for each pair of baseline and tuned runs in a study.

    The join key is study and passenger, so a large run is distributed across all tasks and runs with no passenger
    in common are never paired. Skewed keys (passengers shared by many runs) are also split across tasks.
    """
    runs_df = (
        MODEL_RUNS.read(spark, input_dir)
        .filter("study_id IS NOT NULL")
        .select("run_id", "study_id", "model_kind")
    )
    outcomes_df = _read_latest_log_entries(spark, input_dir).selectExpr(
        "run_id", KEY, "actual = predicted AS is_right"
    )
    entries_df = materialize(lookup_join(outcomes_df, runs_df, ["run_id"], [KEY]))

    def select_entries(model_kind: str) -> DataFrame:
        filtered_df = entries_df.filter(F.col("model_kind") == model_kind)
        return filtered_df.selectExpr(
            "study_id",
            KEY,
            f"run_id AS {model_kind}_run_id",
            f"is_right AS {model_kind}_right",
        )

    return (
        grid_join(
            select_entries("baseline"), select_entries("tuned"), ["study_id", KEY]
        )
        .groupBy("baseline_run_id", "tuned_run_id", "study_id")
        .agg(
            F.expr("count_if(baseline_right AND tuned_right) AS n_both_right"),
            F.expr("count_if(NOT baseline_right AND tuned_right) AS n_mended"),
            F.expr("count_if(baseline_right AND NOT tuned_right) AS n_broken"),
            F.expr("count_if(NOT baseline_right AND NOT tuned_right) AS n_both_wrong"),
            F.expr(
                "(count_if(tuned_right) - count_if(baseline_right)) / count(*) AS accuracy_gain"
            ),
        )
    )
