"""Champion/challenger promotion: a new model supersedes the latest saved one only if its holdout accuracy is higher."""

from __future__ import annotations

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.ml.classifier import fit_cleaned, compute_fit_digest, predict
from marginfold.ml.cleaning import Cleaner
from marginfold.ml.stored import export_model_tables
from marginfold.operators.reshape import union_with_source, union_all
from marginfold.operators.sampling import assign_stratified_split
from marginfold.operators.trials import get_best_hyperparameters
from marginfold.operators.validation import filter_valid_rows
from marginfold.passengers import KEY, COLUMN_ROLES, SCORING, SEARCH_TRIALS, TARGET
from marginfold.plans.inputs import read_model_tables, load_latest_model, training_rows
from marginfold.runtime import repartition_small_scan
from marginfold.sources.outputs import Outputs


def promote_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    **svm_settings: Any,
) -> DataFrame:
    """Train a challenger with the best recorded hyperparameters and promote it if it beats the latest saved model.

    The challenger is fitted on the train split and needs strictly higher holdout accuracy. Returns every valid
    labelled and scoring passenger with both models' predictions and the selected model's prediction. Writes
    ``both_predictions``, the ``decision`` with both accuracies, the selected model's ``predictions`` for the scoring
    passengers, and copies of ``saved_models`` and ``support_vectors`` with any promoted model appended under the
    next id. The append is idempotent: a rerun on the same data adds no rows.
    """
    outputs = Outputs(spark, output_dir)
    champion = load_latest_model(spark, input_dir)
    hyperparameters = (
        get_best_hyperparameters(SEARCH_TRIALS.read(spark, input_dir)).asDict()
        | svm_settings
    )
    labelled_df = assign_stratified_split(
        training_rows(spark, input_dir), COLUMN_ROLES.keys
    )
    cleaner = Cleaner.for_roles(COLUMN_ROLES).fit(labelled_df)
    train_df = cleaner.transform(labelled_df).filter("split_name = 'train'")
    challenger = PipelineModel(
        [cleaner, *fit_cleaned(train_df, COLUMN_ROLES, **hyperparameters).model.stages]
    )

    scoring_df = repartition_small_scan(
        filter_valid_rows(SCORING.read(spark, input_dir), COLUMN_ROLES).select(
            KEY, *COLUMN_ROLES.inputs
        )
    )
    champion_margins_df = champion.margins(
        union_with_source("dataset", {"labelled": labelled_df, "scoring": scoring_df})
    )
    scored_df = predict(
        challenger,
        champion_margins_df.withColumn("old_predicted", F.expr("int(margin > 0)")).drop(
            "margin"
        ),
    )
    predictions_df = outputs["both_predictions"].replace(
        scored_df.selectExpr(
            "dataset",
            KEY,
            "label",
            "split_name",
            "old_predicted",
            "predicted AS new_predicted",
        )
    )
    decision_df = predictions_df.filter("split_name = 'holdout'").selectExpr(
        "count(*) AS n_holdout",
        "avg(int(old_predicted = label)) AS old_accuracy",
        "avg(int(new_predicted = label)) AS new_accuracy",
        "count_if(new_predicted = label) > count_if(old_predicted = label) AS promoted",
    )
    promoted = outputs["decision"].replace(decision_df).first().promoted

    if not outputs["saved_models"].exists():
        models_df, vectors_df = read_model_tables(spark, input_dir)
        outputs["support_vectors"].replace(vectors_df)
        outputs["saved_models"].replace(
            models_df.withColumn("fit_digest", F.lit(None).cast("string"))
        )
    if promoted:
        digest = compute_fit_digest(
            train_df.select(*COLUMN_ROLES.features, "label"),
            sorted(hyperparameters.items()),
        )
        _save_model_if_absent(challenger, labelled_df, digest, outputs)

    selected_prediction = F.col("new_predicted" if promoted else "old_predicted")
    result_df = predictions_df.withColumns(
        {"promoted": F.lit(promoted), "predicted": selected_prediction}
    )
    outputs["predictions"].replace(
        predictions_df.filter("dataset = 'scoring'").select(
            KEY, selected_prediction.cast("boolean").alias(TARGET)
        )
    )
    return result_df


def _save_model_if_absent(
    model: PipelineModel, raw_df: DataFrame, digest: str, outputs: Outputs
) -> None:
    """Save ``model`` unless ``digest`` is already stored.

    The model row is written last, so orphaned support vectors from an interrupted run are overwritten.
    """
    models_df = outputs["saved_models"].read()
    vectors_df = outputs["support_vectors"].read()
    max_model_id, n_digest_matches = models_df.agg(
        F.max("model_id"), F.count_if(F.col("fit_digest") == digest)
    ).first()
    if n_digest_matches:
        return
    new_model_df, new_vectors_df = export_model_tables(
        model, raw_df, COLUMN_ROLES, max_model_id + 1
    )
    existing_vectors_df = vectors_df.filter(F.col("model_id") != max_model_id + 1)
    vector_id = F.col("vector_id") + (
        existing_vectors_df.agg(F.max("vector_id")).first()[0] or 0
    )
    outputs["support_vectors"].replace(
        union_all(
            [existing_vectors_df, new_vectors_df.withColumn("vector_id", vector_id)]
        )
    )
    outputs["saved_models"].replace(
        union_all([models_df, new_model_df.withColumn("fit_digest", F.lit(digest))])
    )
