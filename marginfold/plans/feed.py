"""Batch processing of ``passenger_feed``, the change log of new and corrected passenger records.

A passenger's latest event is the one with the most recent change time, treating null as oldest, with ties
broken by the highest event id. Stored rows track their source event, so applying the feed is idempotent and
independent of batch boundaries and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.ml.classifier import fit_raw
from marginfold.ml.stored import StoredModelBatch
from marginfold.operators.reshape import union_all
from marginfold.operators.validation import is_valid, filter_valid_rows
from marginfold.operators.versions import get_latest_per_key
from marginfold.passengers import (
    ATTRIBUTES,
    FEED,
    FEED_ORDER,
    KEY,
    LABELLED,
    OUTCOME_REPORTS,
    REPORT_ORDER,
    COLUMN_ROLES,
    SCORING,
    TARGET,
)
from marginfold.plans.inputs import load_latest_model
from marginfold.runtime import (
    materialize,
    materialize_with_count,
    repartition_small_scan,
)
from marginfold.sources.outputs import KeyedOutput, Outputs


def _get_latest_events(feed: DataFrame, columns: list[str]) -> DataFrame:
    keyed_events = feed.filter(F.col(KEY).isNotNull()).select(
        KEY, *FEED_ORDER, *columns
    )
    return get_latest_per_key(keyed_events, [KEY], FEED_ORDER)


def _open_latest_output(
    outputs: Outputs, name: str, summed: tuple[str, ...] = ()
) -> KeyedOutput:
    return outputs.keyed(
        name, lambda df: get_latest_per_key(df, [KEY], FEED_ORDER, summed), keys=[KEY]
    )


def open_passengers_output(outputs: Outputs) -> KeyedOutput:
    """Open the ``passengers`` output of `merge_feed`. ``original`` is 1 for passengers in the scoring table."""
    return _open_latest_output(outputs, "passengers", summed=("original",))


def open_quarantine_output(outputs: Outputs) -> KeyedOutput:
    """Open the ``quarantine`` output of `merge_feed`, deduplicated by event id."""
    return outputs.keyed("quarantine", lambda df: df.dropDuplicates(["event_id"]))


def merge_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``passengers``, which the first run initialises from the scoring table.

    An event overwrites all attributes without validation. ``merge_action`` shows how a row relates to the scoring
    table: 'kept', 'updated' or 'inserted'. Events without a passenger id go to ``quarantine``. A run writes only
    the passengers in the feed, and readers see the previous version of the table until the write completes.
    """
    outputs = Outputs(spark, output_dir)
    feed = FEED.read(spark, input_dir)
    passengers_output = open_passengers_output(outputs)
    events = _get_latest_events(feed, ATTRIBUTES).selectExpr("*", "0L AS original")
    if not passengers_output.exists():
        scoring_df = SCORING.read(spark, input_dir).selectExpr(
            KEY, *ATTRIBUTES, "1L AS original"
        )
        passengers_output.upsert(union_all([events.limit(0), scoring_df]), merged=True)
    open_quarantine_output(outputs).upsert(feed.filter(F.col(KEY).isNull()))
    passengers_output.upsert(events, merged=True)
    action_expr = "CASE WHEN event_id IS NULL THEN 'kept' WHEN original = 1 THEN 'updated' ELSE 'inserted' END"
    return passengers_output.read().selectExpr(
        KEY, *ATTRIBUTES, "event_id", f"{action_expr} AS merge_action"
    )


def read_rescored_predictions(outputs: Outputs, model_id: int) -> DataFrame:
    """Read the current ``predictions`` that `rescore_changed` wrote for a model."""
    return (
        _open_latest_output(outputs, f"model_{model_id}/predictions")
        .read()
        .select(KEY, TARGET)
        .dropna()
    )


def _predict(
    model: StoredModelBatch, df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    return model.margins(
        repartition_small_scan(filter_valid_rows(df, COLUMN_ROLES))
    ).selectExpr(*passthrough_columns, f"margin > 0 AS {TARGET}")


def rescore_changed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest stored model's predictions, rescoring only passengers changed by the feed.

    Returns every passenger with the prediction before and after the feed, null where the record is absent or
    invalid. Tables are stored under ``model_<id>``, so a newer model starts from scratch. The first run scores the
    scoring table into ``first_predictions``. ``applied_events`` tracks the last event applied per passenger; only
    newer events are scored and upserted into ``predictions``, and invalid ones delete the prediction.
    Only the affected rows are written, so nothing is written if there are no newer events.
    """
    model = load_latest_model(spark, input_dir)
    root_outputs = Outputs(spark, output_dir)
    model_outputs = root_outputs.below(f"model_{max(model.models)}")
    initial_output = model_outputs["first_predictions"]
    predictions_output, applied_output = (
        _open_latest_output(model_outputs, name)
        for name in ("predictions", "applied_events")
    )
    scoring_df = SCORING.read(spark, input_dir)
    initial_predictions = (
        initial_output.read()
        if initial_output.exists()
        else initial_output.replace(_predict(model, scoring_df, [KEY]))
    )

    events = _get_latest_events(FEED.read(spark, input_dir), COLUMN_ROLES.inputs)
    if is_incremental := applied_output.exists():
        passenger_state = applied_output.read().select(
            KEY, F.struct(*FEED_ORDER).alias("known")
        )
        is_newer = F.col("known").isNull() | (F.struct(*FEED_ORDER) > F.col("known"))
        events = (
            events.join(passenger_state, KEY, "left").filter(is_newer).drop("known")
        )
    pending_events, n_pending = materialize_with_count(events)
    if n_pending or not is_incremental:
        version_columns = [KEY, *FEED_ORDER]
        tombstones = pending_events.filter(
            ~is_valid(COLUMN_ROLES, labelled=False)
        ).select(version_columns)
        changes = union_all(
            [_predict(model, pending_events, version_columns), tombstones]
        )
        if not predictions_output.exists():
            predictions_output.upsert(
                union_all([changes.limit(0), initial_predictions]), merged=True
            )
        predictions_output.upsert(changes, merged=True)
        applied_output.upsert(pending_events.select(version_columns), merged=True)

    partial_results = [
        scoring_df.selectExpr(KEY, "false AS touched"),
        applied_output.read().selectExpr(KEY, "true AS touched"),
        initial_predictions.selectExpr(KEY, f"{TARGET} AS old_transported"),
        read_rescored_predictions(root_outputs, max(model.models)).selectExpr(
            KEY, f"{TARGET} AS new_transported"
        ),
    ]
    passenger_state = [
        F.max(name).alias(name)
        for name in ("touched", "old_transported", "new_transported")
    ]
    return union_all(partial_results).groupBy(KEY).agg(*passenger_state)


def retrain_with_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the labelled data plus feed passengers with a reported outcome, then score the feed passengers.

    Passengers whose latest event is invalid are excluded. The label comes from the latest report with a non-null
    outcome, and a labelled event replaces the labelled row with the same id. Writes ``training_rows``, and saves
    ``model`` as a new version alongside the earlier ones.
    """
    outputs = Outputs(spark, output_dir)
    reports = OUTCOME_REPORTS.read(spark, input_dir).filter(
        f"{KEY} IS NOT NULL AND {TARGET} IS NOT NULL"
    )
    labels = get_latest_per_key(reports, [KEY], REPORT_ORDER).selectExpr(
        KEY, f"int({TARGET}) AS label"
    )
    valid_events = filter_valid_rows(
        _get_latest_events(FEED.read(spark, input_dir), COLUMN_ROLES.inputs),
        COLUMN_ROLES,
    )
    events = materialize(valid_events.join(labels, KEY, "left"))

    columns = [KEY, *COLUMN_ROLES.inputs, "label"]
    labelled_events = events.filter("label IS NOT NULL").select(*columns)
    existing_df = filter_valid_rows(
        LABELLED.read(spark, input_dir), COLUMN_ROLES
    ).select(*columns)
    training_df = outputs["training_rows"].replace(
        union_all(
            [existing_df.join(labelled_events, KEY, "left_anti"), labelled_events]
        )
    )
    fit_result = fit_raw(repartition_small_scan(training_df, reused=True), COLUMN_ROLES)
    outputs.replace(model=fit_result.model, fit=fit_result.record(spark))
    n_fitted = F.lit(fit_result.svm["n_fitted"]).cast("bigint").alias("n_fitted")
    return fit_result.model.transform(events).select(
        KEY, "event_id", "label", n_fitted, "predicted"
    )
