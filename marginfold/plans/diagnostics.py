"""Diagnostics for the stored models, and feature drift between the labelled and scoring datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginfold.ml.stored import StoredModelBatch, margins_of_all
from marginfold.operators import diagnostics, metrics
from marginfold.operators.reshape import union_all
from marginfold.operators.sampling import SEED
from marginfold.passengers import KEY, COLUMN_ROLES
from marginfold.plans.inputs import (
    read_model_tables,
    read_raw_datasets,
    filter_valid_datasets,
    read_valid_labelled,
)
from marginfold.runtime import repartition_small_scan
from marginfold.sources.outputs import Outputs

MARGIN_DECIMALS = 9


def roc_analysis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each stored model's ROC AUC and most accurate threshold on the labelled rows.

    Each distinct margin, rounded to nine decimals, is a threshold; margins at or above it predict 1. Ties count
    as half in the AUC, which is null if a class is absent. Writes ``curves`` with the counts at every threshold.
    """
    models, support_vectors = read_model_tables(spark, input_dir)
    valid_df = repartition_small_scan(
        read_valid_labelled(spark, input_dir).select("label", *COLUMN_ROLES.inputs)
    )
    scored_df = margins_of_all(
        valid_df, models, support_vectors, COLUMN_ROLES
    ).withColumn("margin", F.round("margin", MARGIN_DECIMALS))
    curves = Outputs(spark, output_dir)["curves"].replace(
        diagnostics.compute_roc_curves(scored_df, ["model_id"])
    )
    return diagnostics.summarise_roc_curves(
        union_all([curves, models.select("model_id")]), ["model_id"]
    )


def permutation_importance(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute the drop in the latest stored model's accuracy when each feature is permuted across passengers.

    The model is not refitted. The result is empty if there is no model or no valid labelled passenger.
    """
    models, support_vectors = read_model_tables(spark, input_dir)
    latest_model = StoredModelBatch(
        models.orderBy(F.desc("model_id")).limit(1), support_vectors, COLUMN_ROLES
    )
    valid_df = read_valid_labelled(spark, input_dir).select(
        KEY, F.col("label").alias("actual"), *COLUMN_ROLES.inputs
    )
    scored_df = latest_model.margins(
        diagnostics.permute_each_column(
            valid_df, COLUMN_ROLES.keys, COLUMN_ROLES.inputs, seed
        )
    )
    accuracies = metrics.accuracy(
        scored_df.withColumn("predicted", F.expr("int(margin > 0)")),
        ["model_id", "shuffled"],
    )
    baseline_accuracy = F.max(
        F.when(F.col("shuffled").isNull(), F.col("accuracy"))
    ).over(Window.partitionBy("model_id"))
    return (
        accuracies.select(
            F.col("shuffled").alias("column_name"),
            "n_rows",
            baseline_accuracy.alias("accuracy"),
            F.col("accuracy").alias("shuffled_accuracy"),
        )
        .filter("column_name IS NOT NULL")
        .replace(
            {bins.source: bins.output for bins in COLUMN_ROLES.bins},
            subset="column_name",
        )
        .withColumn("importance", F.expr("accuracy - shuffled_accuracy"))
    )


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each raw feature's drift, from 0 to 1, between the valid labelled and scoring passengers.

    When drift is high, holdout accuracy is a poor estimate of prediction quality.
    """
    return diagnostics.compute_drift(
        filter_valid_datasets(read_raw_datasets(spark, input_dir)),
        COLUMN_ROLES.numbers,
        COLUMN_ROLES.categories,
    )
