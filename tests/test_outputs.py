"""Tests for versioned outputs under reruns, interrupted writes and batch replays."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from marginfold.operators.versions import sum_per_key
from marginfold.runtime import materialize, get_shared_dir, create_small_dataframe
from marginfold.sources.outputs import KeyedOutput, VersionedOutput, Outputs
from tests.helpers import to_sorted_rows


def test_rerun_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    output_dir = tmp_path / "odd [name] *"
    (output_dir / "table").mkdir(parents=True)
    (output_dir / "table" / "valuable.txt").write_text("kept")
    table = Outputs(spark, output_dir)["table"]
    assert not table.exists()

    first_version_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert to_sorted_rows(table.read()) == [(10,), (11,), (12,)]
    assert to_sorted_rows(first_version_df) == [(0,), (1,), (2,)]
    assert (output_dir / "table" / "valuable.txt").read_text() == "kept"


def test_interrupted_write_keeps_last_committed_version(spark, tmp_path):
    table = Outputs(spark, tmp_path)["table"]
    table.replace(spark.range(1))

    def write_then_fail(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.commit(write_then_fail)
    assert table.read().count() == 1
    table.replace(spark.range(2))
    assert table.read().count() == 2


def test_append_is_idempotent(spark, tmp_path):
    log = Outputs(spark, tmp_path)["log"]
    for sequence in (2, 0, 2, 1, 0):
        log.append(spark.range(sequence, sequence + 1), sequence)
    assert to_sorted_rows(log.read()) == [(0,), (1,), (2,)]


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    totals = KeyedOutput(
        spark, str(tmp_path), lambda df: sum_per_key(df, ["key"]), compact_after=3
    )
    for batch_id in range(7):
        for _ in range(2):
            totals.upsert(
                create_small_dataframe(
                    spark, [("all", 1), (str(batch_id % 2), 1)], "key string, n bigint"
                ),
                batch_id,
            )
        previous_df = totals.rows_before(batch_id)
        assert (
            dict(to_sorted_rows(totals.merge(previous_df)))["all"] == batch_id
            if batch_id
            else previous_df is None
        )
        assert len(totals.versions()) <= 3
    assert to_sorted_rows(totals.read()) == [("0", 4), ("1", 3), ("all", 7)]
    with pytest.raises(ValueError, match="unmerged upserts"):
        VersionedOutput(spark, str(tmp_path)).read()


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete version"):
        Outputs(spark, tmp_path)["table"].read()


def test_staging_tables_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert str(shared_dir) in materialize(spark.range(1)).inputFiles()[0]
    assert str(shared_dir) in Outputs(spark, None).root != Outputs(spark, None).root


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"
