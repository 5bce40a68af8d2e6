"""Streaming jobs over a landing directory of CSV manifests. Files must appear atomically, for example by a rename.

Lines that cannot be parsed go to ``rejected_lines``, and files that were not read are listed in ``skipped_files``.
"""

from __future__ import annotations

from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.errors import InsufficientDataError
from marginfold.ml.incremental import IncrementalSVC
from marginfold.ml.training_set import compute_scale_gamma
from marginfold.operators import metrics
from marginfold.operators.reshape import union_all
from marginfold.operators.validation import filter_invalid_rows, filter_valid_rows
from marginfold.operators.versions import get_latest_per_key
from marginfold.passengers import ATTRIBUTES, KEY, MANIFEST_SCHEMA, COLUMN_ROLES, TARGET
from marginfold.runtime import (
    cached,
    run_in_parallel,
    materialize,
    create_small_dataframe,
    repartition_small_scan,
)
from marginfold.sources.csv_reader import (
    LINE_KEY,
    get_accepted_records,
    parse_lines,
    get_rejected_lines,
)
from marginfold.sources.line_reader import (
    CSV_FILES,
    FileSelection,
    number_lines,
    stream_text,
    unread_files,
)
from marginfold.sources.outputs import APPENDED, KeyedOutput, Outputs
from marginfold.streaming.runner import FILES_PER_BATCH, BatchHandler, run_batches
from marginfold.streaming.statistics import RunningSummary, build_preprocessing_models

PROGRESS_SCHEMA = (
    "batch_id bigint, action string, n_files bigint, n_rows bigint, n_fitted bigint, "
    "accuracy_before double, accuracy_after double"
)


def _for_each_batch(
    input_dir: str,
    outputs: Outputs,
    files_per_batch: int,
    selection: FileSelection,
    handle_records: BatchHandler,
) -> None:
    def process_batch(text_df: DataFrame, batch_id: int) -> None:
        # Materialize the result; otherwise every action and filter on the records would parse the lines again.
        parsed_df = materialize(
            parse_lines(repartition_small_scan(number_lines(text_df)), MANIFEST_SCHEMA)
        )
        outputs["rejected_lines"].append(get_rejected_lines(parsed_df), batch_id)
        handle_records(get_accepted_records(parsed_df), batch_id)

    run_batches(
        stream_text(outputs.spark, input_dir, files_per_batch, selection),
        outputs,
        process_batch,
    )
    outputs["skipped_files"].replace(unread_files(outputs.spark, input_dir, selection))


def open_records_output(outputs: Outputs) -> KeyedOutput:
    """Return the ``passengers`` output of `stream_csv_upsert`."""
    return outputs.keyed(
        "passengers",
        lambda df: get_latest_per_key(df, ["labelled", KEY], LINE_KEY, ["n_records"]),
    )


def stream_csv_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    selection: FileSelection = CSV_FILES,
) -> DataFrame:
    """Upsert records into ``passengers``, deduplicating by id separately for labelled and unlabelled files.

    The last record by file name and then line number is kept; ``n_records`` counts all records received for
    the key.
    """
    outputs = Outputs(spark, output_dir)
    passengers = open_records_output(outputs)

    def upsert_batch(records: DataFrame, batch_id: int) -> None:
        updates_df = records.selectExpr(
            "labelled", KEY, *LINE_KEY, *ATTRIBUTES, TARGET, "1 AS n_records"
        )
        passengers.upsert(updates_df, batch_id)

    _for_each_batch(input_dir, outputs, files_per_batch, selection, upsert_batch)
    return passengers.read()


def stream_update_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    selection: FileSelection = CSV_FILES,
    **svm_settings: Any,
) -> DataFrame:
    """Update the ``PipelineModel`` in ``model`` as labelled manifests arrive, without rereading earlier ones.

    After every batch, fill values, scaling, categories and kernel width reflect all rows so far, and the classifier
    adds landmarks where the batch is far from earlier data; see `marginfold.ml.incremental`. Rows are buffered in
    ``waiting_rows`` only while they lack a class or a value required for the initial fit.

    Returns ``progress``, with one row per batch. ``action`` is 'wait', 'fit' or 'update'. ``accuracy_before`` is
    the previous model's out-of-sample accuracy on the batch; ``accuracy_after`` is the new model's accuracy on the
    same rows. Invalid records go to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    trainer = _IncrementalTrainer(outputs, IncrementalSVC(**svm_settings))

    def train_on_batch(records: DataFrame, batch_id: int) -> None:
        labelled_df = records.filter("labelled")
        outputs["quarantine"].append(
            filter_invalid_rows(labelled_df, COLUMN_ROLES), batch_id
        )
        with cached(
            filter_valid_rows(labelled_df, COLUMN_ROLES).select(
                "file_name", "label", *COLUMN_ROLES.inputs
            )
        ) as valid:
            trainer.learn(valid, batch_id)

    _for_each_batch(input_dir, outputs, files_per_batch, selection, train_on_batch)
    return outputs["progress"].read().orderBy("batch_id")


class _IncrementalTrainer:
    """Trains the model one micro-batch at a time and saves each model version under its batch id."""

    def __init__(self, outputs: Outputs, svc: IncrementalSVC):
        self.outputs, self.svc = outputs, svc
        self._loaded: dict[str, PipelineModel] = {}

    def learn(self, valid: DataFrame, batch_id: int) -> None:
        progress = self.outputs["progress"]
        if progress.holds(batch_id):
            return
        n_files, n_rows = valid.agg(F.count_distinct("file_name"), F.count("*")).first()
        previous_model = self._model_before(batch_id)
        action, new_model = (
            self._next_model(previous_model, valid, batch_id)
            if n_rows
            else ("wait", previous_model)
        )
        tasks = [
            partial(_compute_accuracy, model if n_rows else None, valid)
            for model in (previous_model, new_model)
        ]
        if action != "wait":
            tasks.append(partial(self._save, new_model, batch_id))
        accuracies = run_in_parallel(valid.sparkSession, tasks)[:2]
        n_fitted = new_model.stages[-1]["n_fitted"] if new_model else 0
        row = (batch_id, action, n_files, n_rows, n_fitted, *accuracies)
        progress.append(
            create_small_dataframe(self.outputs.spark, [row], PROGRESS_SCHEMA), batch_id
        )

    def _save(self, model: PipelineModel, batch_id: int) -> None:
        self._loaded = {
            self.outputs["model"].commit(model.save, APPENDED, batch_id): model
        }

    def _model_before(self, batch_id: int) -> PipelineModel | None:
        prior_paths = [
            version.path
            for version in self.outputs["model"].versions()
            if version.sequence < batch_id
        ]
        return (
            (self._loaded.get(prior_paths[-1]) or PipelineModel.load(prior_paths[-1]))
            if prior_paths
            else None
        )

    def _next_model(
        self, before: PipelineModel | None, valid: DataFrame, batch_id: int
    ) -> tuple[str, PipelineModel | None]:
        summary = RunningSummary(self.outputs, COLUMN_ROLES).add(valid, batch_id)
        if before:
            cleaner, encoder = build_preprocessing_models(summary, COLUMN_ROLES)
            _, previous_encoder, svm = before.stages
            svc = self.svc.copy(
                {
                    self.svc.gamma: self.svc.gamma_or(
                        compute_scale_gamma(*encoder.fitted_moments())
                    )
                }
            )
            reencoded_landmarks = encoder.moved_from(
                previous_encoder, np.array(svm["vectors"])
            )
            svm = svc.update(
                svm, encoder.transform(cleaner.transform(valid)), reencoded_landmarks
            )
            return "update", PipelineModel([cleaner, encoder, svm])
        buffer_output = self.outputs.keyed("waiting_rows", merge=lambda df: df)
        train_df = union_all(
            df for df in (valid, buffer_output.rows_before(batch_id)) if df is not None
        )
        try:
            cleaner, encoder = build_preprocessing_models(summary, COLUMN_ROLES)
            return "fit", PipelineModel(
                [
                    cleaner,
                    encoder,
                    self.svc.fit(encoder.transform(cleaner.transform(train_df))),
                ]
            )
        except InsufficientDataError:
            buffer_output.upsert(valid, batch_id)
            return "wait", None


def _compute_accuracy(model: PipelineModel | None, valid: DataFrame) -> float | None:
    if model is None:
        return None
    return (
        metrics.accuracy(model.transform(valid).withColumnRenamed("label", "actual"))
        .first()
        .accuracy
    )
