"""Tests for reports on small tables with hand-computed expected values."""

import math
from datetime import datetime

import pytest

from marginfold.passengers import LABELLED, MODEL_RUNS, PREDICTION_LOG, SEARCH_TRIALS
from marginfold.plans import runs, studies
from tests.helpers import to_sorted_rows, write_table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")

    def write_rows(table, column_names: str, rows: list[tuple], **constants) -> None:
        write_table(
            data_dir,
            table,
            [dict(zip(column_names.split(), row)) | constants for row in rows],
        )

    passengers = [
        ("a", "Aro", 5.0, 0.0, True),
        ("b", "Aro", 30.0, 0.0, False),
        ("c", "Bex", 70.0, 9.0, True),
    ]
    constant_columns = {"cryo_sleep": False, "destination": "X", "vip": False}
    write_rows(
        LABELLED,
        "passenger_id home_planet age spa transported",
        passengers,
        **constant_columns
    )
    model_runs = [(1, "baseline", "scale", 2.0), (2, "tuned", "1e-2", 3.0)]
    write_rows(
        MODEL_RUNS,
        "run_id model_kind gamma_text fit_seconds",
        model_runs,
        study_id=7,
        kernel="rbf",
        c=1.0,
    )
    # The baseline predicts only passenger "a" correctly. The tuned run is correct for "b", and for "c" on a retry.
    entries = [(1, 1, "a", 1, 1), (2, 1, "b", 0, 1), (3, 1, "c", 1, 0)]
    entries += [
        (4, 2, "a", 1, 0),
        (5, 2, "b", 0, 0),
        (6, 2, "c", 1, 0),
        (7, 2, "c", 1, 1),
    ]
    write_rows(
        PREDICTION_LOG,
        "entry_id run_id passenger_id actual predicted",
        entries,
        scored_at=datetime(2025, 3, 1),
    )
    trials = [
        (0, 1.0, 0.05, [0.5] * 5),
        (1, 9.0, 0.01, [0.75] * 5),
        (2, 100.0, 0.001, [0.25] * 5),
        (3, 1.0, 1.0, [1]),
    ]
    write_rows(SEARCH_TRIALS, "trial_no c gamma fold_scores", trials, study_id=7)
    return str(data_dir)


def test_tuning_gain(spark, folder):
    assert to_sorted_rows(runs.tuning_gain(spark, folder)) == [
        (1, 2, 7, 0, 2, 1, 0, 1 / 3)
    ]


def test_accuracy_by_segment(spark, folder):
    actual = (
        runs.accuracy_by_segment(spark, folder)
        .filter("column_name = 'home_planet'")
        .drop("column_name")
    )
    assert to_sorted_rows(actual) == [
        (1, "Aro", 2, 1, 0.5),
        (1, "Bex", 1, 0, 0),
        (2, "Aro", 2, 1, 0.5),
        (2, "Bex", 1, 1, 1),
    ]


def test_run_comparison(spark, folder):
    assert to_sorted_rows(runs.run_comparison(spark, folder)) == [
        (1, "baseline", "rbf", 1.0, "scale", None, 1 / 3, None, 2.0),
        (2, "tuned", "rbf", 1.0, "fixed", 0.01, 2 / 3, 0.75, 3.0),
    ]


def test_search_landscape(spark, folder):
    actual = to_sorted_rows(studies.search_landscape(spark, folder))
    assert actual == [(1, 1, 2, 1, 0.625, 0.625, 0.75), (3, 0, 1, 1, 0.25, 0.25, 0.25)]
