"""Tests that per-batch reads and writes do not grow with the state accumulated by earlier batches."""

import shutil
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginfold.operators.fit_statistics import compute_fit_statistics
from marginfold.passengers import (
    FEED,
    OUTCOME_REPORTS,
    PREDICTION_LOG,
    SAVED_MODELS,
    SUPPORT_VECTORS,
)
from marginfold.plans import feed
from marginfold.roles import Bins, ColumnRoles
from marginfold.sources.outputs import KeyedOutput, Outputs
from marginfold.streaming import quality, quality_sql
from marginfold.streaming.statistics import RunningSummary
from tests.helpers import assert_same_rows, run_sql, settings, write_table

pytestmark = pytest.mark.slow

N_BATCHES = 10
START_TIME = datetime(2025, 3, 1)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Record the number of stored rows each batch reads through `KeyedOutput.rows_before`."""
    counts = []
    original_rows_before = KeyedOutput.rows_before

    def spy_rows_before(*args):
        df = original_rows_before(*args)
        counts.append(0 if df is None else df.count())
        return df

    monkeypatch.setattr(KeyedOutput, "rows_before", spy_rows_before)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield counts


def count_rows_per_version(table_dir: Path) -> list[int]:
    counts = Counter()
    for path in table_dir.rglob("*.parquet"):
        counts[path.relative_to(table_dir).parts[0]] += pq.read_metadata(path).num_rows
    return [counts[version] for version in sorted(counts)]


def deliver(data_dir: Path, table, batch_id: int, rows: list[dict]) -> None:
    write_table(data_dir / "staging", table, rows)
    Path(table.path(data_dir)).mkdir(exist_ok=True)
    shutil.copyfile(
        table.path(data_dir / "staging"), f"{table.path(data_dir)}/{batch_id}.parquet"
    )


def test_confusion_matrix_io_is_bounded_with_late_retries(spark, tmp_path, rows_read):
    for batch_id in range(N_BATCHES):
        keys = [(100 * batch_id, n) for n in range(50)] + [
            (100 * max(batch_id - 2, 0), n) for n in range(5)
        ]
        entries = [
            {
                "entry_id": 100 * batch_id + offset,
                "run_id": run_id,
                "passenger_id": str(n),
                "scored_at": START_TIME,
            }
            | {"actual": n % 2, "predicted": (offset + batch_id) // 3 % 2}
            for offset, (run_id, n) in enumerate(keys)
        ]
        deliver(tmp_path, PREDICTION_LOG, batch_id, entries)
    result = quality.stream_confusion_matrix(
        spark, str(tmp_path), tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(result, run_sql(quality_sql.CONFUSION_COUNTS, tmp_path))
    assert len(rows_read) == N_BATCHES and max(rows_read) <= 55
    assert (
        max(count_rows_per_version(tmp_path / "out/entries")) == 55
        and max(count_rows_per_version(tmp_path / "out/counts")) == 2
    )


def test_daily_accuracy_io_is_bounded_with_late_reports(
    spark, small_dir, tmp_path, rows_read
):
    for table in (SAVED_MODELS, SUPPORT_VECTORS):
        shutil.copyfile(table.path(small_dir), table.path(tmp_path))
    for batch_id in range(N_BATCHES):
        event_times = {
            n: START_TIME + timedelta(n)
            for n in range(20 * batch_id, 20 * batch_id + 20)
        }
        events = [
            {"event_id": n, "passenger_id": str(n), "changed_at": ts}
            for n, ts in event_times.items()
        ]
        reports = [
            {
                "report_id": n,
                "passenger_id": str(n - 9),
                "transported": True,
                "reported_at": ts - timedelta(n % 4),
            }
            for n, ts in event_times.items()
        ]
        deliver(tmp_path, FEED, batch_id, events)
        deliver(tmp_path, OUTCOME_REPORTS, batch_id, reports)
    result = quality.stream_delayed_accuracy(
        spark, str(tmp_path), tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(result, run_sql(quality_sql.DAILY_ACCURACY, tmp_path))
    assert len(rows_read) == N_BATCHES and 0 < max(rows_read) <= 20
    assert max(count_rows_per_version(tmp_path / "out/timeline")) == 40


def test_exact_median_of_continuous_values_uses_compact_summary(spark, tmp_path):
    roles = ColumnRoles((), "label", bins=(Bins("age", "age_group", -1.0, (25.0,)),))
    ages_df = spark.range(60_000).selectExpr(
        "id % 3 AS batch", "20 + pmod(xxhash64(id), 1000000000) / 1e8 AS age"
    )
    running_summary = RunningSummary(Outputs(spark, tmp_path), roles)
    for batch_id in range(3):
        summary_df = running_summary.add(
            ages_df.filter(f"batch = {batch_id}"), batch_id
        )
    actual_df = compute_fit_statistics(summary_df, roles).select(
        "n_present", "fill_number", "centre"
    )
    expected_exprs = [
        "count(*) AS n_present",
        "median(age) AS fill_number",
        "avg(int(age > 25)) AS centre",
    ]
    assert_same_rows(actual_df, ages_df.selectExpr(*expected_exprs))
    assert (
        summary_df.count() < 1000
        and max(count_rows_per_version(tmp_path / "summary")) < 500
    )
    assert max(count_rows_per_version(tmp_path / "numbers")) <= 20_000


@pytest.mark.parametrize(
    "job, table",
    [(feed.merge_feed, "passengers"), (feed.rescore_changed, "*/predictions")],
)
def test_single_row_feed_writes_single_row(spark, small_dir, tmp_path, job, table):
    job(spark, small_dir, tmp_path / "out")
    shutil.copytree(
        small_dir, tmp_path / "in", ignore=shutil.ignore_patterns(f"{FEED.name}.*")
    )
    (tmp_path / "in").chmod(0o700)
    write_table(tmp_path / "in", FEED, [{"event_id": -1, "passenger_id": "new"}])
    assert (
        job(spark, str(tmp_path / "in"), tmp_path / "out")
        .filter("passenger_id = 'new'")
        .count()
        == 1
    )
    assert count_rows_per_version(next((tmp_path / "out").glob(table)))[-1] == 1
