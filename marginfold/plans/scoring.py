"""Batch scoring of passengers with the models in ``saved_models`` and ``support_vectors``, without refitting.

Every job first validates the models it uses, and fails on nulls, arrays of the wrong length or a scale of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.ml.stored import margins_of_all
from marginfold.operators.reshape import union_all
from marginfold.operators.validation import filter_valid_rows
from marginfold.passengers import KEY, COLUMN_ROLES, SCORING, TARGET
from marginfold.plans.inputs import (
    read_model_tables,
    load_latest_model,
    get_quarantine_rows,
    read_valid_labelled,
)
from marginfold.runtime import repartition_small_scan
from marginfold.sources.outputs import Outputs


def saved_model_margins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid scoring passenger with every saved model. Writes ``predictions`` and ``quarantine``."""
    scoring_df = SCORING.read(spark, input_dir)
    valid_df = repartition_small_scan(
        filter_valid_rows(scoring_df, COLUMN_ROLES).select(KEY, *COLUMN_ROLES.inputs)
    )
    margins_df = margins_of_all(
        valid_df, *read_model_tables(spark, input_dir), COLUMN_ROLES
    )
    return Outputs(spark, output_dir).replace(
        predictions=margins_df.selectExpr(
            "model_id", KEY, "margin", f"margin > 0 AS {TARGET}"
        ),
        quarantine=get_quarantine_rows(scoring=scoring_df),
    )["predictions"]


def nearest_support_vectors(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Explain the latest model's scores with the ``count`` nearest support vectors per valid scoring passenger.

    A vector's ``contribution`` to the margin is its weight times its kernel ``similarity``.
    """
    valid_df = repartition_small_scan(
        filter_valid_rows(SCORING.read(spark, input_dir), COLUMN_ROLES)
    )
    ranked_df = (
        load_latest_model(spark, input_dir)
        .neighbours(valid_df, count)
        .select(KEY, F.posexplode("neighbours"))
    )
    return ranked_df.selectExpr(
        KEY,
        "pos + 1 AS similarity_rank",
        "col.vector_id",
        "col.similarity",
        "col.contribution",
    )


def saved_model_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy and mean hinge loss of every saved model on the current valid labelled passengers."""
    models_df, vectors_df = read_model_tables(spark, input_dir)
    valid_df = repartition_small_scan(
        read_valid_labelled(spark, input_dir).select("label", *COLUMN_ROLES.inputs)
    )
    margins_df = margins_of_all(valid_df, models_df, vectors_df, COLUMN_ROLES).select(
        "model_id", "label", "margin"
    )
    grouped_by_model = union_all([margins_df, models_df.select("model_id")]).groupBy(
        "model_id"
    )
    return grouped_by_model.agg(
        F.expr("count(margin) AS n_rows"),
        F.expr("count_if(int(margin > 0) = label) AS n_correct"),
        F.expr("avg(int(int(margin > 0) = label)) AS accuracy"),
        F.expr(
            "avg(greatest(0, 1 - (2 * label - 1) * margin)) FILTER (WHERE margin IS NOT NULL) AS mean_hinge"
        ),
    )
