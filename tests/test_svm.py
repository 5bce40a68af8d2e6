"""Tests for the kernel SVM classifier on small problems with known solutions."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from marginfold.errors import DataError, ConvergenceError, InsufficientDataError
from marginfold.ml import hinge, solver
from marginfold.ml.classifier import fit_and_predict
from marginfold.ml.incremental import IncrementalSVC
from marginfold.ml.svm import KernelSVC
from marginfold.ml.training_set import training_set
from marginfold.roles import Bins, ColumnRoles
from tests import exact
from tests.helpers import settings

HIGH_PRECISION_PARAMS = {"smoothing": 1e-6, "tolerance": 1e-9}


def table(spark, points, labels):
    columns = {
        "id": np.arange(len(labels)),
        "features": np.asarray(points, float).tolist(),
        "label": list(labels),
    }
    return spark.createDataFrame(pa.table(columns))


def margins(model, df) -> np.ndarray:
    return model.transform(df).toPandas().sort_values("id").margin.to_numpy()


def generate_ring_data(n_rows: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, 3))
    noisy_radius = np.linalg.norm(points, axis=1) + rng.normal(0, 0.2, n_rows)
    return points, (noisy_radius > 1.5).astype(int).tolist()


@pytest.mark.parametrize("c", [1.0, 10.0])
def test_xor_margins_match_closed_form(spark, c):
    df = table(spark, [[-1, -1], [1, 1], [-1, 1], [1, -1]], [0, 0, 1, 1])
    magnitude = min(1, c * (1 - math.exp(-2)) ** 2)
    model = KernelSVC(c=c, gamma=0.5, **HIGH_PRECISION_PARAMS).fit(df)
    np.testing.assert_allclose(
        margins(model, df), [-magnitude, -magnitude, magnitude, magnitude], atol=1e-4
    )


def test_fit_matches_exact_svm_with_one_landmark_per_row(spark):
    points, labels = generate_ring_data(120)
    points = np.vstack([points, np.repeat(points[:1], 60, axis=0)])
    labels = labels + [0, 1, 1] * 20
    df = table(spark, points, labels)
    exact_svm = exact.fit_exact_svm(points, labels, c=3.0)

    model = KernelSVC(c=3.0, **HIGH_PRECISION_PARAMS).fit(df)
    assert model["gamma"] == pytest.approx(exact_svm.gamma) and model["n_fitted"] == 180
    np.testing.assert_allclose(margins(model, df), exact_svm.margins(points), atol=2e-3)


@pytest.mark.parametrize(
    "c, gamma", [(0.1, 0.001), (100.0, 0.001), (200.0, 0.08), (100.0, 1.0)]
)
def test_objective_is_near_minimum_across_search_space(spark, c, gamma):
    points, labels = generate_ring_data(1500)
    model = KernelSVC(c=c, gamma=gamma).fit(table(spark, points, labels))
    fitted_svm = exact.ExactSvm(
        np.array(model["vectors"]),
        np.array(model["weights"]),
        model["intercept"],
        gamma,
    )
    min_objective = exact.fit_exact_svm(points, labels, c, gamma).objective(
        points, labels, c
    )
    assert fitted_svm.objective(points, labels, c) < 1.05 * min_objective
    assert model["n_passes"] <= 15


def test_model_is_independent_of_partitioning_and_tree_aggregation(spark, monkeypatch):
    df = table(spark, *generate_ring_data(900))
    baseline_model = KernelSVC(n_landmarks=40).fit(df.coalesce(1))
    monkeypatch.setattr(hinge, "FAN_IN", 2)
    monkeypatch.setattr("marginfold.ml.training_set.MAX_TASK_ROWS", 120)
    tree_agg_model = KernelSVC(n_landmarks=40).fit(df.repartition(7))
    np.testing.assert_allclose(
        margins(tree_agg_model, df), margins(baseline_model, df), atol=1e-6
    )


@pytest.mark.parametrize("shape", ["noisy", "separable", "rare"])
def test_subsampled_hessian_converges_to_same_minimum(spark, shape):
    points, noisy_labels = generate_ring_data(12_000)
    labels = {
        "noisy": noisy_labels,
        "separable": points[:, 0] > 0,
        "rare": points[:, 0] > 2.5,
    }[shape]
    with training_set(table(spark, points, np.array(labels, int))) as training:
        gamma, landmarks = KernelSVC(n_landmarks=24).kernel_for(training)
        problem = solver.Problem(50.0, gamma, landmarks.points)
        [subsampled_fit] = solver.solve(training, [problem])
        [full_fit] = solver.solve(
            training, [problem], solver.SolverSettings(hessian_rows=solver.NO_TEST_FOLD)
        )
    assert not np.allclose(subsampled_fit.curvature, full_fit.curvature)
    assert subsampled_fit.objective == pytest.approx(full_fit.objective, rel=0.005)
    assert subsampled_fit.n_passes <= full_fit.n_passes + 3


@pytest.mark.parametrize(
    "c, gamma, kind",
    [(0.1, 4.0, np.float32), (100.0, 4.0, np.float32), (1.0, 0.05, np.float64)],
)
def test_float32_requires_well_separated_landmarks_and_converges_to_same_minimum(
    spark, c, gamma, kind
):
    with training_set(table(spark, *generate_ring_data(6000))) as training:
        landmarks = (
            KernelSVC(n_landmarks=600, gamma=gamma).kernel_for(training)[1].points
        )
        problem = solver.Problem(c, gamma, landmarks)
        [default_fit] = solver.solve(training, [problem])
        [full_fit] = solver.solve(
            training, [problem], solver.SolverSettings(hessian_rows=solver.NO_TEST_FOLD)
        )
    assert (
        solver._select_dtype(
            solver.build_kernel_norm_prior(landmarks, gamma), solver.SolverSettings()
        )
        is kind
    )
    assert default_fit.objective == pytest.approx(full_fit.objective, rel=0.002)
    assert default_fit.n_passes <= full_fit.n_passes + 2


def test_zero_leverage_rows_get_minimum_sampling_probability():
    sampling = hinge.HessianSampling(
        share=0.5, mean_bend=1.0, per_bend=2.0, least_share=0.05
    )
    np.testing.assert_allclose(
        sampling.chances(np.array([0, 0.1, 0.9, 1.5, 40])), [0.05, 0.2, 0.5, 0.75, 1]
    )


def test_cache_eviction_between_passes_does_not_change_weights(spark, monkeypatch):
    df = table(spark, *generate_ring_data(300))
    original_sum_over_rows = hinge.sum_over_rows
    baseline_model = KernelSVC(n_landmarks=20).fit(df)

    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return original_sum_over_rows(*args)

    monkeypatch.setattr(hinge, "sum_over_rows", clear_cache_and_sum)
    np.testing.assert_allclose(
        KernelSVC(n_landmarks=20).fit(df)["weights"],
        baseline_model["weights"],
        atol=1e-8,
    )


def test_kernel_error_determines_landmark_count_and_reaching_limit_is_recorded(spark):
    with training_set(table(spark, *generate_ring_data(3000))) as training:
        smooth, narrow, capped = (
            KernelSVC(gamma=gamma, max_landmarks=limit).kernel_for(training)[1]
            for gamma, limit in [(0.3, 2000), (5.0, 2000), (5.0, 300)]
        )
    assert len(smooth.points) < len(capped.points) < len(narrow.points)
    assert narrow.kernel_error <= 0.07 < capped.kernel_error
    assert [landmarks.at_ceiling for landmarks in (smooth, narrow, capped)] == [
        False,
        False,
        True,
    ]


def test_large_hessians_in_separate_tasks_give_same_objectives(spark, monkeypatch):
    with training_set(table(spark, *generate_ring_data(500))) as training:
        gamma, landmarks = KernelSVC(n_landmarks=60).kernel_for(training)
        problems = [solver.Problem(c, gamma, landmarks.points) for c in (1.0, 5.0)]
        batched_fits = solver.solve(training, problems)
        monkeypatch.setattr(hinge, "COLLECTED_BYTES", 1)
        separate_fits = solver.solve(training, problems)
    assert [fit.objective for fit in separate_fits] == pytest.approx(
        [fit.objective for fit in batched_fits]
    )


def test_unconverged_fit_raises_convergence_error(spark):
    with pytest.raises(ConvergenceError, match="2 passes"):
        KernelSVC(max_passes=2).fit(table(spark, *generate_ring_data(200)))


def test_large_input_gets_more_tasks_than_input_partitions(spark, monkeypatch):
    monkeypatch.setattr("marginfold.ml.training_set.MAX_TASK_ROWS", 100)
    with training_set(table(spark, *generate_ring_data(3000))) as training:
        sizes = (
            training.rows.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .toPandas()["count"]
        )
    assert len(sizes) == training.n_tasks == 30 and sizes.max() < 150


def test_large_input_is_repartitioned_evenly(spark, monkeypatch):
    monkeypatch.setattr("marginfold.ml.training_set.EVEN_ROWS", 1000)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}), training_set(
        table(spark, *generate_ring_data(3000))
    ) as training:
        sizes = (
            training.rows.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .toPandas()["count"]
        )
    assert sizes.sum() == 3000 and sizes.max() < 1.1 * 3000 / training.n_tasks


def test_bytes_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("marginfold.ml.training_set.MAX_TASK_BYTES", 100_000)
    points = np.random.default_rng(0).normal(size=(2000, 50))
    with training_set(table(spark, points, np.arange(2000) % 2)) as training:
        sizes = (
            training.rows.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .toPandas()["count"]
        )
    assert sizes.sum() == 2000 and sizes.max() * points[0].nbytes < 100_000


def test_landmark_candidate_byte_limit_is_checked_before_collect(spark, monkeypatch):
    monkeypatch.setattr("marginfold.ml.landmarks.MAX_CANDIDATE_BYTES", 1000)
    with pytest.raises(DataError, match="lower max_landmarks"):
        KernelSVC().fit(table(spark, *generate_ring_data(100)))


def test_identical_features_predict_majority_class(spark):
    df = table(spark, [[2.0, 2.0]] * 5, [1, 1, 1, 0, 0])
    model = KernelSVC().fit(df)
    assert model["gamma"] == 1 and (margins(model, df) > 0).all()


@pytest.mark.parametrize(
    "rows, error, message",
    [
        ([], InsufficientDataError, "no rows"),
        ([([0.0], 1), ([1.0], 1)], InsufficientDataError, "one class"),
        ([([0.0], 0), ([math.nan], 1)], DataError, "finite"),
        ([([0.0], 0), ([None], 1)], DataError, "finite"),
        ([([0.0], 0), ([1.0], 1), (None, 1)], DataError, "finite"),
        ([([0.0], 0), ([1.0, 2.0], 1)], DataError, "equally long"),
        ([([0.0], 0), ([1.0], 2)], Exception, "0 or 1"),
        ([([0.0], 0), ([1.0], None)], Exception, "0 or 1"),
    ],
)
def test_fit_rejects_invalid_training_data(spark, rows, error, message):
    with pytest.raises(error, match=message):
        KernelSVC().fit(
            spark.createDataFrame(rows, "features array<double>, label int")
        )


def test_fit_leaves_no_cached_dataframes(spark):
    spark.catalog.clearCache()
    KernelSVC(n_landmarks=10).fit(table(spark, *generate_ring_data(50)))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_estimator_works_with_spark_cross_validator(spark):
    svc = KernelSVC(n_landmarks=30)
    grid = ParamGridBuilder().addGrid(svc.gamma, [1e4, 0.3]).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin")
    cv = CrossValidator(
        estimator=svc, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2
    )
    assert cv.fit(table(spark, *generate_ring_data(300))).bestModel["gamma"] == 0.3


def test_incremental_updates_approach_full_fit(spark):
    batches = [generate_ring_data(400, seed) for seed in range(5)]
    test_df = table(spark, *generate_ring_data(1000, seed=9))
    estimator = IncrementalSVC(n_landmarks=80, gamma=0.3)
    initial_model = model = estimator.fit(table(spark, *batches[0]))
    for batch in batches[1:]:
        model = estimator.update(model, table(spark, *batch))
    full_model = estimator.fit(
        table(spark, *(np.concatenate(arrays) for arrays in zip(*batches)))
    )

    def compute_margin_mae(candidate) -> float:
        return np.abs(margins(candidate, test_df) - margins(full_model, test_df)).mean()

    assert model["n_fitted"] == 2000
    assert compute_margin_mae(model) < compute_margin_mae(initial_model) / 3
    assert (
        (margins(model, test_df) > 0) == (margins(full_model, test_df) > 0)
    ).mean() > 0.99


def test_fit_and_predict_supports_custom_column_roles(spark):
    accounts_df = spark.range(3000).selectExpr(
        "id AS account",
        "if(id % 17 = 0, null, int(pmod(hash(id), 4) * 100)) AS calls",
        "if(id % 19 = 0, null, pmod(hash(id, 1), 3)) AS tariff",
        "pmod(hash(id, 2), 10) AS years",
        "(pmod(hash(id), 4) = 0) != (pmod(hash(id, 2), 10) > 4) AS left_us",
    )
    roles = ColumnRoles(
        ("account",),
        "left_us",
        ("calls",),
        ("tariff",),
        (Bins("years", "tenure", -1, (1, 4)),),
    )
    scored = fit_and_predict(
        accounts_df.where("account < 2000"), accounts_df.where("account >= 2000"), roles
    ).toPandas()
    assert (
        list(scored.columns) == [*accounts_df.columns, "margin", "predicted"]
        and scored.calls.max() == 300
    )
    assert len(scored) == 1000 and (scored.predicted == scored.left_us).mean() > 0.93


@pytest.mark.parametrize(
    "role",
    [
        {"amounts": ("x",)},
        {"categories": ("x",)},
        {"bins": (Bins("x", "x", -1, (0, 1)),)},
    ],
    ids=str,
)
def test_fit_and_predict_supports_single_feature_type(spark, role):
    df = spark.range(60).selectExpr("id", "id % 3 AS x", "id % 3 = 1 AS middle")
    scored = fit_and_predict(
        df, df, ColumnRoles(("id",), "middle", **role), c=10.0
    ).toPandas()
    assert len(scored) == 60 and (scored.predicted == scored.middle).all()


def test_fit_and_predict_supports_column_names_with_spaces(spark):
    df = spark.range(60).selectExpr(
        "id % 3 AS `unit price`", "id % 2 AS `sales area`", "id % 3 = 1 AS `is due`"
    )
    roles = ColumnRoles(
        (), "is due", amounts=("unit price",), categories=("sales area",)
    )
    scored = fit_and_predict(df, df, roles, c=10.0).toPandas()
    assert (scored.predicted == scored["is due"]).all()
