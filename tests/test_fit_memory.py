"""Driver memory usage during fitting does not scale with the number of concurrent trials and folds."""

import threading
import tracemalloc
from functools import partial

import numpy as np

from marginfold.ml import blas, hinge, landmarks, solver
from marginfold.ml.training_set import training_set
from marginfold.passengers import COLUMN_ROLES
from marginfold.runtime import run_in_parallel
from tests.test_svm import generate_ring_data, table


def test_concurrent_fits_use_less_memory_than_one_matrix_each(spark):
    points, labels = generate_ring_data(1000)
    n_trials, n_folds, n_landmarks = 5, 4, 600
    problems = [solver.Problem(1.0, 4.0, points[:n_landmarks])] * n_folds
    one_step_settings = solver.SolverSettings(smoothing=1.0, tolerance=np.inf)
    with training_set(table(spark, points, labels)) as training:
        tracemalloc.start()
        try:
            run_in_parallel(
                spark,
                [
                    partial(
                        solver.solve,
                        training,
                        problems,
                        one_step_settings,
                        keep_curvature=False,
                    )
                ]
                * n_trials,
            )
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert peak_bytes < n_trials * n_folds * 8 * n_landmarks**2


def test_kernel_error_computation_respects_thread_limit(spark, monkeypatch):
    points = generate_ring_data(600)[0]
    ones = np.ones(600)
    candidates = landmarks.LandmarkCandidates(
        points, ones, ones, np.linspace(0.1, 1, 600)
    )
    cache = landmarks.LandmarkCache(
        candidates, landmarks.LandmarkConfig(n_landmarks=50)
    )
    thread_ids = set()
    original_unexplained = landmarks.unexplained
    barrier = threading.Barrier(8)

    def spy_unexplained(*args):
        thread_ids.add(threading.get_ident())
        return original_unexplained(*args)

    def get_kernel_error():
        barrier.wait(60)
        return cache.choose(1.0).kernel_error

    monkeypatch.setattr(landmarks, "unexplained", spy_unexplained)
    assert len(set(run_in_parallel(spark, [get_kernel_error] * 8))) == 1
    assert 0 < len(thread_ids) <= blas.MATRIX_THREADS


def test_fits_in_one_pass_share_collect_size_limit(spark, monkeypatch):
    monkeypatch.setattr("marginfold.ml.training_set.MAX_TASK_ROWS", 125)
    monkeypatch.setattr(hinge, "COLLECTED_BYTES", 32_000)
    points, labels = generate_ring_data(500)
    with training_set(table(spark, points, labels)) as training:
        collected_bytes = []
        original_to_arrow = type(training.rows).toArrow

        def spy_to_arrow(df):
            result = original_to_arrow(df)
            collected_bytes.append(result.nbytes)
            return result

        monkeypatch.setattr(type(training.rows), "toArrow", spy_to_arrow)
        one_step_settings = solver.SolverSettings(smoothing=1.0, tolerance=np.inf)
        solver.solve(
            training, [solver.Problem(1.0, 1.0, points[:60])] * 2, one_step_settings
        )
    assert 0 < sum(collected_bytes) <= hinge.COLLECTED_BYTES
