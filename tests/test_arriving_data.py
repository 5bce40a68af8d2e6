"""Incremental jobs produce the same table regardless of input order, batching and crashes."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from marginfold.operators.validation import filter_valid_rows
from marginfold.passengers import (
    FEED,
    LABELLED,
    OUTCOME_REPORTS,
    PREDICTION_LOG,
    COLUMN_ROLES,
)
from marginfold.plans import feed, feed_sql, manifests_sql
from marginfold.sources import files
from marginfold.sources.outputs import Outputs
from marginfold.streaming import feed as feed_streams
from marginfold.streaming import feed_sql as feed_streams_sql
from marginfold.streaming import quality, quality_sql
from marginfold.streaming.manifests import stream_csv_upsert, stream_update_model
from tests import exact
from tests.helpers import assert_same_rows, run_sql, write_manifests

pytestmark = pytest.mark.slow

N_PARTS = 4
LOG_TABLES = (FEED, OUTCOME_REPORTS, PREDICTION_LOG)


class IncrementalInput:
    """An input directory with complete static tables and log tables that are delivered incrementally."""

    def __init__(self, source: str, folder: Path):
        self.source, self.folder = source, str(folder)
        shutil.copytree(
            source,
            folder,
            ignore=shutil.ignore_patterns(*(f"{log.name}.*" for log in LOG_TABLES)),
        )
        for log in LOG_TABLES:
            Path(log.path(self.folder)).mkdir()

    def deliver(self, parts, logs=LOG_TABLES) -> None:
        for log in logs:
            rows = pq.read_table(log.path(self.source))
            for part in parts:
                part_rows = rows.take(list(range(part, len(rows), N_PARTS)))
                pq.write_table(
                    part_rows, f"{log.path(self.folder)}/part-{part}.parquet"
                )


@pytest.fixture
def inbox(awkward_dir, tmp_path):
    return IncrementalInput(awkward_dir, tmp_path / "in")


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Make the next write to a table fail after its files are written but before they are committed."""
    original_touch = files.touch

    def inject_failure(table: str) -> None:
        def fail_once(spark, path):
            if f"/{table}/" not in path:
                return original_touch(spark, path)
            monkeypatch.setattr(files, "touch", original_touch)
            raise OSError("made-up crash")

        monkeypatch.setattr(files, "touch", fail_once)

    return inject_failure


@pytest.mark.parametrize(
    "job, quarantine",
    [
        (feed_streams.stream_encode_feed, lambda outputs: outputs["quarantine"]),
        (feed_streams.stream_score_feed, feed_streams.unscored_events),
    ],
    ids=["stream_encode_feed", "stream_score_feed"],
)
def test_invalid_events_are_quarantined_exactly_once(
    spark, inbox, tmp_path, job, quarantine
):
    inbox.deliver(range(N_PARTS))
    job(spark, inbox.folder, tmp_path / "out", files_per_batch=2)
    invalid_events_sql = (
        "SELECT event_id FROM passenger_feed EXCEPT SELECT event_id FROM usable"
    )
    quarantined_df = (
        quarantine(Outputs(spark, tmp_path / "out")).read().select("event_id")
    )
    assert_same_rows(
        quarantined_df,
        run_sql(
            f"WITH {feed_streams_sql.VALID_EVENTS_CTE} {invalid_events_sql}",
            inbox.source,
        ),
    )


@pytest.mark.parametrize(
    "order",
    [(FEED, OUTCOME_REPORTS), (OUTCOME_REPORTS, FEED)],
    ids=["events", "reports"],
)
def test_delayed_accuracy_is_independent_of_stream_arrival_order(
    spark, inbox, tmp_path, order
):
    for log in order:
        inbox.deliver(range(N_PARTS), [log])
        result = quality.stream_delayed_accuracy(
            spark, inbox.folder, tmp_path / "out", files_per_batch=2
        )
    assert_same_rows(result, run_sql(quality_sql.DAILY_ACCURACY, inbox.source))


@pytest.mark.parametrize(
    "job, sql, crashing_table",
    [
        (feed.merge_feed, feed_sql.MERGED_PASSENGERS, "passengers"),
        (feed.rescore_changed, feed_sql.OLD_AND_NEW_PREDICTIONS, "applied_events"),
    ],
    ids=["merge_feed", "rescore_changed"],
)
def test_feed_jobs_are_incremental_and_idempotent(
    spark, awkward_dir, tmp_path, crash_before_commit, job, sql, crashing_table
):
    for batch_index, parts in enumerate([[2], [3, 0], [1, 2]]):
        batch_input = IncrementalInput(awkward_dir, tmp_path / f"in-{batch_index}")
        batch_input.deliver(parts)
        crash_before_commit(crashing_table)
        with pytest.raises(OSError, match="made-up crash"):
            job(spark, batch_input.folder, tmp_path / "out")
        result = job(spark, batch_input.folder, tmp_path / "out")
    assert_same_rows(result, run_sql(sql, awkward_dir))


def test_rescoring_deletes_invalid_passengers_and_rerun_writes_nothing(
    spark, awkward_dir, tmp_path
):
    result = feed.rescore_changed(spark, awkward_dir, tmp_path)
    stored_df = feed.read_rescored_predictions(Outputs(spark, tmp_path), 5)
    assert not result.where(
        "old_transported IS NOT NULL AND new_transported IS NULL"
    ).isEmpty()
    assert_same_rows(
        stored_df,
        result.selectExpr("passenger_id", "new_transported AS transported").dropna(),
    )

    paths_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(feed.rescore_changed(spark, awkward_dir, tmp_path), result)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_csv_upsert_is_independent_of_file_order(
    spark, small_dir, tmp_path, crash_before_commit
):
    lines = pd.read_parquet(f"{small_dir}/manifest_lines.parquet")
    arrives_first = lines.file_name.isin(sorted(set(lines.file_name))[::-2])

    def run_stream():
        return stream_csv_upsert(
            spark, str(tmp_path / "in"), tmp_path / "out", files_per_batch=1
        )

    write_manifests(tmp_path / "in", lines[arrives_first])
    run_stream()
    write_manifests(tmp_path / "in", lines[~arrives_first])
    crash_before_commit("rejected_lines")
    with pytest.raises(Exception, match="made-up crash"):
        run_stream()
    actual = (
        run_stream().toPandas().set_index(["labelled", "passenger_id"]).sort_index()
    )

    records = (
        run_sql(manifests_sql.ACCEPTED_RECORDS, small_dir)
        .to_pandas()
        .sort_values(["file_name", "line_no"])
    )
    by_passenger = records.set_index(["labelled", "passenger_id"]).groupby(level=[0, 1])
    expected = by_passenger.tail(1).assign(n_records=by_passenger.size()).sort_index()
    pd.testing.assert_frame_equal(actual, expected)
    rejected_df = Outputs(spark, tmp_path / "out")["rejected_lines"].read()
    assert_same_rows(rejected_df, run_sql(manifests_sql.REJECTED_LINES, small_dir))


def test_incremental_model_accuracy_is_comparable_to_full_refit(
    spark, medium_dir, tmp_path, crash_before_commit
):
    def run_stream():
        return stream_update_model(
            spark, str(tmp_path / "in"), tmp_path / "out", files_per_batch=3
        )

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one_class.csv").write_text("PassengerId,Transported\nx,True\n")
    assert run_stream().select("action", "n_rows", "n_fitted").collect() == [
        ("wait", 1, 0)
    ]

    lines = pd.read_parquet(f"{medium_dir}/manifest_lines.parquet")
    arrives_first = lines.file_name.isin(sorted(set(lines.file_name))[::2])
    write_manifests(tmp_path / "in", lines[arrives_first])
    run_stream()
    write_manifests(tmp_path / "in", lines[~arrives_first])
    crash_before_commit("progress")
    with pytest.raises(Exception, match="made-up crash"):
        run_stream()
    progress = run_stream().toPandas().sort_values("batch_id")

    records = run_sql(manifests_sql.ACCEPTED_RECORDS, medium_dir).to_pandas()
    train = exact.get_labeled_rows(records[records.labelled])
    test = exact.read_labeled_rows(medium_dir, "labelled_passengers")
    assert (
        list(progress.batch_id) == list(range(len(progress)))
        and (progress.action == "update").sum() >= 2
    )
    assert progress.n_fitted.iloc[-1] == progress.n_rows.sum() == len(train) + 1

    model = PipelineModel.load(Outputs(spark, tmp_path / "out")["model"].current_path())
    scored = model.transform(
        filter_valid_rows(LABELLED.read(spark, medium_dir), COLUMN_ROLES)
    ).toPandas()
    refit_accuracy = exact.accuracy(
        exact.clean_features(train, train), exact.clean_features(test, train)
    )
    assert (scored.predicted == scored.label).mean() > refit_accuracy - 0.015


def generate_passengers(
    n_rows: int, planets: str, spending: float, seed: int
) -> pd.DataFrame:
    """Generate synthetic passengers whose label depends on home planet and deviation from mean log spending."""
    rng = np.random.default_rng(seed)
    planet_index = rng.integers(2, size=n_rows)
    spending_offset = rng.normal(size=n_rows)
    columns = {
        "PassengerId": np.arange(n_rows),
        "HomePlanet": np.array([*planets])[planet_index],
    }
    columns |= {
        "Spa": np.exp(spending + spending_offset),
        "Age": rng.uniform(0, 80, n_rows),
        "Destination": "X",
    }
    labels = (planet_index == 1) ^ (spending_offset > 0.5) ^ (rng.random(n_rows) < 0.05)
    return pd.DataFrame(
        columns | {"VIP": False, "CryoSleep": False, "Transported": labels}
    )
