"""Streaming jobs that keep model quality metrics up to date when later records revise earlier ones.

Both jobs persist the records they have processed, partitioned so that a batch reads only the affected part of the
history. They compute that part's metrics before and after the batch, and add the delta to the running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.operators.joins import as_of_join, lookup_join
from marginfold.operators.reshape import union_all
from marginfold.operators.versions import get_latest_per_key, sum_per_key
from marginfold.passengers import (
    FEED,
    KEY,
    LOG_ORDER,
    OUTCOME_REPORTS,
    PREDICTION_LOG,
    COLUMN_ROLES,
    TARGET,
)
from marginfold.plans.inputs import load_latest_model
from marginfold.runtime import cached
from marginfold.sources.outputs import KeyedOutput, Outputs
from marginfold.streaming.feed import is_valid_event
from marginfold.streaming.runner import FILES_PER_BATCH, run_batches

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}

OUTCOME_WINDOW_DAYS = 7
OUTCOME_WINDOW = f"INTERVAL {24 * OUTCOME_WINDOW_DAYS} HOURS"
RUNS_PER_PARTITION = 16


def _compute_deltas(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return delta rows whose sums per key equal ``after`` minus ``before``."""
    retractions_df = before.withColumns(
        {name: -F.col(name) for name in before.columns if name not in keys}
    )
    return union_all([after, retractions_df])


def _merge_confusion_counts(rows: DataFrame) -> DataFrame:
    accuracy = F.expr(
        f"try_divide(true_negatives + true_positives, {' + '.join(CONFUSION_CELLS)})"
    )
    return sum_per_key(rows.drop("accuracy"), ["run_id"]).withColumn(
        "accuracy", accuracy
    )


def open_counts_output(outputs: Outputs) -> KeyedOutput:
    """Open the ``counts`` output of `stream_confusion_matrix`. Each batch writes deltas only for its own runs."""
    return outputs.keyed("counts", _merge_confusion_counts)


def stream_confusion_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    runs_per_partition: int = RUNS_PER_PARTITION,
) -> DataFrame:
    """Incrementally update each run's confusion counts and accuracy in ``counts`` from ``prediction_log``.

    Only the latest entry per run and passenger is counted and stored in ``entries``: a retry retracts the previous
    entry's contribution, while duplicates and late-arriving older entries have no effect. Entries are stored in
    partitions of ``runs_per_partition`` consecutive run ids; this value must not change for a given output directory.
    """
    outputs = Outputs(spark, output_dir)
    key_columns = ["run_id", KEY]
    counts = open_counts_output(outputs)
    run_partition = F.expr(f"run_id DIV {runs_per_partition}")
    entries = outputs.keyed(
        "entries",
        lambda rows: get_latest_per_key(rows, key_columns, LOG_ORDER),
        partition=run_partition,
    )

    def to_confusion_flags(rows: DataFrame) -> DataFrame:
        flags = [
            f"int(actual = {pair[0]} AND predicted = {pair[1]}) AS {name}"
            for name, pair in CONFUSION_CELLS.items()
        ]
        return rows.selectExpr("run_id", *flags)

    def compute_count_deltas(
        incoming_df: DataFrame, history_df: DataFrame | None
    ) -> DataFrame:
        if history_df is None:
            return to_confusion_flags(incoming_df)
        affected_df = history_df.join(incoming_df, key_columns, "left_semi")
        after_df = entries.merge(union_all([affected_df, incoming_df]))
        before_df = entries.merge(affected_df)
        return _compute_deltas(
            to_confusion_flags(after_df), to_confusion_flags(before_df), ["run_id"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(entries.merge(batch_df)) as incoming_df:
            counts.upsert(
                compute_count_deltas(
                    incoming_df,
                    entries.rows_before(batch_id, incoming_df.select(run_partition)),
                ),
                batch_id,
            )
            entries.upsert(incoming_df, batch_id, merged=True)

    log_stream = PREDICTION_LOG.read_stream(spark, input_dir, files_per_batch)
    run_batches(
        log_stream.filter("actual IN (0, 1) AND predicted IN (0, 1)"),
        outputs,
        process_batch,
    )
    return counts.read()


def compute_daily_counts(timeline_df: DataFrame) -> DataFrame:
    """Compute ``n_scored``, ``n_matched`` and ``n_correct`` per ``event_date``.

    The timeline has one row per prediction or report (``is_report``), with ``id``, the passenger key, the timestamp
    ``at`` and the predicted or reported outcome. Each prediction is matched to the latest report up to the end of
    its outcome window, provided that report is not older than the prediction. The as-of join avoids a many-to-many
    join between a passenger's events and reports.
    """
    predictions_df = (
        timeline_df.filter("NOT is_report").groupBy(KEY, "at", TARGET).count()
    )
    deadlines_df = predictions_df.selectExpr(
        KEY, TARGET, "count", "at AS changed_at", f"at + {OUTCOME_WINDOW} AS at"
    )
    reports_df = timeline_df.filter("is_report").select(KEY, "at", "id", TARGET)
    time_bucket = F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', at) DIV 15")
    is_matched = "report.at >= changed_at"
    return (
        as_of_join(deadlines_df, reports_df, [KEY], "at", time_bucket, "report")
        .groupBy(F.expr("date(changed_at) AS event_date"))
        .agg(
            F.expr("sum(count) AS n_scored"),
            F.expr(f"sum(if({is_matched}, count, 0)) AS n_matched"),
            F.expr(
                f"sum(if({is_matched} AND report.{TARGET} = {TARGET}, count, 0)) AS n_correct"
            ),
        )
    )


def _find_affected_rows(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return historical rows within one outcome window of the time range of their passenger's incoming rows.

    This covers every prediction that a new report can match, and every report relevant to those predictions or to
    a new one; ``history_df`` only needs the days within one window of an incoming row. A more distant prediction may
    have its report filtered out, but no new report can match it, so it contributes the same counts before and after.
    """
    time_ranges_df = incoming_df.groupBy(KEY).agg(
        F.expr(f"min(at) - {OUTCOME_WINDOW} AS since"),
        F.expr(f"max(at) + {OUTCOME_WINDOW} AS until"),
    )
    return (
        lookup_join(history_df, time_ranges_df, [KEY], ["id"])
        .filter("at BETWEEN since AND until")
        .select(*history_df.columns)
    )


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    totals_df = sum_per_key(rows.drop("accuracy"), ["event_date"])
    return totals_df.withColumn("accuracy", F.try_divide("n_correct", "n_matched"))


def stream_delayed_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the latest saved model's accuracy against outcomes reported within a week, in ``daily_accuracy``.

    Every valid event with a ``changed_at`` is scored and compared with its passenger's latest report in the following
    168 hours. Either stream may be ahead of the other. A stream-stream join would need a watermark and would pair
    every event with every report, so both streams are stored in ``timeline`` instead, partitioned by day.
    """
    outputs = Outputs(spark, output_dir)
    model = load_latest_model(spark, input_dir)
    daily_accuracy = outputs["daily_accuracy"]
    epoch_day = F.expr("unix_date(date(at))")
    timeline = outputs.keyed(
        "timeline",
        lambda rows: rows.dropDuplicates(["is_report", "id"]),
        partition=epoch_day,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.margins(batch_df.filter("NOT is_report")).withColumn(
            TARGET, F.col("margin") > 0
        )
        combined_df = union_all([scored_df, batch_df.filter("is_report")]).select(
            "is_report", "id", KEY, "at", TARGET
        )
        with cached(timeline.merge(combined_df)) as incoming_df:
            affected_days_df = incoming_df.select(
                F.explode(
                    F.sequence(
                        epoch_day - OUTCOME_WINDOW_DAYS, epoch_day + OUTCOME_WINDOW_DAYS
                    )
                )
            )
            history_df = timeline.rows_before(batch_id, affected_days_df)
            if history_df is None:
                daily_accuracy.merge_in(
                    compute_daily_counts(incoming_df), batch_id, _merge_daily_counts
                )
                timeline.upsert(incoming_df, batch_id, merged=True)
                return
            with cached(_find_affected_rows(history_df, incoming_df)) as affected_df:
                new_rows_df = incoming_df.join(
                    affected_df, ["is_report", "id"], "left_anti"
                )
                updated_counts_df = compute_daily_counts(
                    union_all([affected_df, new_rows_df])
                )
                daily_accuracy.merge_in(
                    _compute_deltas(
                        updated_counts_df,
                        compute_daily_counts(affected_df),
                        ["event_date"],
                    ),
                    batch_id,
                    _merge_daily_counts,
                )
                timeline.upsert(new_rows_df, batch_id, merged=True)

    events = (
        FEED.read_stream(spark, input_dir, files_per_batch)
        .filter(is_valid_event())
        .filter("changed_at IS NOT NULL")
    )
    reports = OUTCOME_REPORTS.read_stream(spark, input_dir, files_per_batch).dropna(
        subset=[KEY, TARGET]
    )
    tagged_streams = [
        events.selectExpr(
            "false AS is_report",
            "event_id AS id",
            KEY,
            "changed_at AS at",
            *COLUMN_ROLES.inputs,
        ),
        reports.selectExpr(
            "true AS is_report", "report_id AS id", KEY, "reported_at AS at", TARGET
        ),
    ]
    run_batches(union_all(tagged_streams), outputs, process_batch)
    return daily_accuracy.read()
