"""Streaming jobs over ``passenger_feed``: features, predictions, missing-value counts and imputation statistics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.functions.values import missing_flags
from marginfold.ml.encoding import Encoder
from marginfold.operators.fit_statistics import compute_fit_statistics
from marginfold.operators.validation import is_valid
from marginfold.operators.versions import get_latest_per_key, sum_per_key
from marginfold.passengers import (
    ATTRIBUTES,
    FEED,
    FEED_ORDER,
    KEY,
    LABELLED,
    COLUMN_ROLES,
    TARGET,
)
from marginfold.plans.inputs import clean_datasets, load_latest_model
from marginfold.sources.outputs import KeyedOutput, Outputs
from marginfold.streaming.runner import (
    FILES_PER_BATCH,
    run_batches,
    run_stateful_batches,
    deduplicate_stream,
)
from marginfold.streaming.statistics import RunningSummary


def is_valid_event() -> Column:
    """Return a predicate that is true for events with a passenger id and valid numeric values."""
    return F.col(KEY).isNotNull() & is_valid(COLUMN_ROLES, labelled=False)


def _filter_invalid_events(events: DataFrame) -> DataFrame:
    reason = F.when(F.col(KEY).isNull(), "no_id").otherwise("invalid_number")
    return events.filter(~is_valid_event()).withColumn("reason", reason)


def stream_encode_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each valid event's feature vector to ``features`` exactly once; invalid events go to ``quarantine``.

    The first run fits the imputation and encoding pipeline on the labelled passengers and saves it as ``encoding``.
    Later runs load it, so old and new vectors stay comparable when the labelled table changes.
    """
    outputs = Outputs(spark, output_dir)
    if outputs["encoding"].exists():
        encoding_model = PipelineModel.load(outputs["encoding"].current_path())
    else:
        cleaner, cleaned = clean_datasets({"labelled": LABELLED.read(spark, input_dir)})
        encoding_model = PipelineModel(
            [cleaner, Encoder.for_roles(COLUMN_ROLES).fit(cleaned["labelled"])]
        )
        outputs["encoding"].save(encoding_model)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        encoded_df = encoding_model.transform(events.filter(is_valid_event()))
        outputs["features"].append(
            encoded_df.select("event_id", KEY, "features"), batch_id
        )
        outputs["quarantine"].append(_filter_invalid_events(events), batch_id)

    feed = FEED.read_stream(spark, input_dir, files_per_batch)
    run_stateful_batches(deduplicate_stream(feed, "event_id"), outputs, process_batch)
    return outputs["features"].read()


def open_predictions_output(outputs: Outputs) -> KeyedOutput:
    """Return the ``predictions`` output of `stream_score_feed`."""
    return outputs.keyed(
        "predictions", lambda rows: get_latest_per_key(rows, [KEY], FEED_ORDER)
    )


def unscored_events(outputs: Outputs) -> KeyedOutput:
    """Return the ``quarantine`` output of `stream_score_feed`."""
    return outputs.keyed("quarantine", lambda rows: rows.dropDuplicates(["event_id"]))


def stream_score_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each passenger's latest valid event with the latest saved model and upsert it into ``predictions``.

    A late-arriving older event never overwrites a newer one. Invalid events go to ``quarantine`` and leave
    existing predictions unchanged.
    """
    outputs = Outputs(spark, output_dir)
    model = load_latest_model(spark, input_dir)
    predictions = open_predictions_output(outputs)
    quarantine = unscored_events(outputs)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(
            events.filter(is_valid_event()).select(
                KEY, *FEED_ORDER, *COLUMN_ROLES.inputs
            ),
            [KEY],
            FEED_ORDER,
        )
        scored_df = model.margins(latest_df).selectExpr(
            KEY, *FEED_ORDER, "model_id", "margin", f"margin > 0 AS {TARGET}"
        )
        predictions.upsert(scored_df, batch_id)
        quarantine.upsert(_filter_invalid_events(events), batch_id)

    run_batches(
        FEED.read_stream(spark, input_dir, files_per_batch), outputs, process_batch
    )
    return predictions.read().drop("changed_at")


def _merge_missing_counts(rows: DataFrame) -> DataFrame:
    totals = sum_per_key(rows.drop("missing_share"), ["event_date", "column_name"])
    return totals.withColumn("missing_share", F.expr("n_missing / n_events"))


def stream_missing_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily missing-value counts per attribute in ``missing_counts``; late events update past days.

    Every event, valid or not, is counted once, on the date of ``changed_at`` or, if that is null, ``received_at``.
    """
    outputs = Outputs(spark, output_dir)
    counts_output = outputs["missing_counts"]
    feed = FEED.read_stream(spark, input_dir, files_per_batch)
    flagged_df = feed.withColumns(missing_flags(feed, ATTRIBUTES)).selectExpr(
        "event_id", "date(coalesce(changed_at, received_at)) AS event_date", *ATTRIBUTES
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        count_exprs = [F.count_if(name).alias(name) for name in ATTRIBUTES]
        daily_df = events.groupBy("event_date").agg(
            F.expr("count(*) AS n_events"), *count_exprs
        )
        unpivoted_df = daily_df.unpivot(
            ["event_date", "n_events"], ATTRIBUTES, "column_name", "n_missing"
        )
        counts_output.merge_in(unpivoted_df, batch_id, _merge_missing_counts)

    run_stateful_batches(
        deduplicate_stream(flagged_df, "event_id"), outputs, process_batch
    )
    return counts_output.read()


def stream_fit_statistics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain in ``statistics`` the fill values, means and standard deviations of a fit on all valid events so far.

    Each batch is merged into a `RunningSummary`, so no event is read twice, even though a new median age changes
    the imputed value of all earlier missing ages.
    """
    outputs = Outputs(spark, output_dir)
    valid_events = FEED.read_stream(spark, input_dir, files_per_batch).filter(
        is_valid_event()
    )
    summary = RunningSummary(outputs, COLUMN_ROLES)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        outputs["statistics"].replace(
            compute_fit_statistics(summary.add(events, batch_id), COLUMN_ROLES).drop(
                "varies"
            )
        )

    run_stateful_batches(
        deduplicate_stream(
            valid_events.select("event_id", *COLUMN_ROLES.inputs), "event_id"
        ),
        outputs,
        process_batch,
    )
    return outputs["statistics"].read()
