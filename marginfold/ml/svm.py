"""Pipeline stages for an RBF-kernel support vector classifier and an explicit kernel feature map."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.ml.kernel import gram_matrix, kernel_projection, kernel_sum
from marginfold.ml.landmarks import (
    LandmarkCache,
    LandmarkConfig,
    Landmarks,
    sample_candidates,
)
from marginfold.ml.solver import (
    Problem,
    Solution,
    SolverSettings,
    require_positive,
    require_two_classes,
    solve,
)
from marginfold.ml.stage import ParamsStage, param
from marginfold.ml.training_set import TrainingSet, compute_scale_gamma, training_set

SCALE = "scale"
MIN_SMOOTHING_AT_C = 100
EIGENVALUE_FLOOR = 1e-10


class _KernelParams(ParamsStage):
    gamma = param(
        "gamma",
        "the kernel width, or 'scale' to derive it from the variance of the features",
    )
    n_landmarks = param(
        "n_landmarks", "the most vectors that the kernel is expanded in, or 'auto'"
    )
    max_landmarks = param("max_landmarks", "the ceiling for 'auto'")
    kernel_error = param(
        "kernel_error", "the mean share of the kernel that 'auto' may leave unexplained"
    )
    candidates_per_landmark = param(
        "candidates_per_landmark", "how many sampled rows place each landmark"
    )
    seed = param("seed", "seed of the choice of landmarks")
    defaults = {"gamma": SCALE, **LandmarkConfig()._asdict()}

    def landmark_rule(self) -> LandmarkConfig:
        return LandmarkConfig(*(self[name] for name in LandmarkConfig._fields))

    def gamma_or(self, default: float) -> float:
        gamma = default if self["gamma"] == SCALE else float(self["gamma"])
        require_positive(gamma=gamma)
        return gamma

    def kernel_for(self, training: TrainingSet) -> tuple[float, Landmarks]:
        moments = training.moments()
        config = self.landmark_rule()
        gamma = self.gamma_or(compute_scale_gamma(moments.mean, moments.variance))
        return gamma, LandmarkCache(
            sample_candidates(training, config.n_candidates), config
        ).choose(gamma)


class KernelSVC(_KernelParams, Estimator):
    """Binary classifier trained on all rows of ``features`` (a numeric array) and ``label`` (0 or 1).

    Training time scales with rows times landmarks; see `marginfold.ml.landmarks` for the landmark count. If there
    are no more distinct rows than landmarks, the fit is exact up to ``smoothing`` and ``tolerance``; see
    `marginfold.ml.solver`.
    """

    c = param("c", "the penalty on hinge loss")
    smoothing = param(
        "smoothing",
        "how far around its corner the hinge is smoothed at most in the end",
    )
    tolerance = param(
        "tolerance",
        "stop when a step would lower the objective by less than this share",
    )
    max_passes = param("max_passes", "fail if the fit needs more passes over the rows")
    hessian_rows = param(
        "hessian_rows",
        "distinct rows per landmark that shape each step, or 0 for all rows",
    )
    oversampling = param(
        "oversampling",
        "a row's chance to shape a step need not exceed its leverage times this",
    )
    defaults = {**_KernelParams.defaults, "c": 1.0, **SolverSettings()._asdict()}

    def _fit(self, dataset: DataFrame) -> KernelSVCModel:
        with training_set(dataset, self["seed"]) as training:
            return self.fit_prepared(training)

    def solver_settings(self) -> SolverSettings:
        require_positive(c=float(self["c"]))
        # The smoothed hinge loss's effect on rows outside the margin scales with C * smoothing**2.
        smoothing = self["smoothing"] / math.sqrt(
            np.clip(float(self["c"]), 1, MIN_SMOOTHING_AT_C)
        )
        return SolverSettings(
            *(self[name] for name in SolverSettings._fields)
        )._replace(smoothing=smoothing)

    def fit_prepared(self, training: TrainingSet) -> KernelSVCModel:
        """Fit a model on a prepared training set, which can be reused across fits."""
        require_two_classes(training.moments())
        gamma, landmarks = self.kernel_for(training)
        problem = Problem(float(self["c"]), gamma, landmarks.points)
        [solution] = solve(training, [problem], self.solver_settings())
        return self.model_of(problem, solution, landmarks, training.moments().n_rows)

    def model_of(
        self, problem: Problem, solution: Solution, landmarks: Landmarks, n_fitted: int
    ) -> KernelSVCModel:
        return KernelSVCModel(
            c=problem.c,
            gamma=problem.gamma,
            vectors=problem.landmarks.tolist(),
            weights=solution.weights[:-1].tolist(),
            intercept=float(solution.weights[-1]),
            n_fitted=n_fitted,
            n_passes=solution.n_passes,
            kernel_error=landmarks.kernel_error,
            at_ceiling=landmarks.at_ceiling,
        )


class KernelSVCModel(ParamsStage, Model):
    """Adds ``margin`` and ``predicted`` (1 if the margin is positive, else 0). Scoring requires no shuffle."""

    c = param("c", "the penalty that the model was fitted with")
    gamma = param("gamma", "the kernel width")
    vectors = param("vectors", "the points that the margin is expanded in")
    weights = param("weights", "the signed weight of each vector")
    intercept = param("intercept", "the margin far from all vectors")
    n_fitted = param("n_fitted", "the number of training rows")
    n_passes = param("n_passes", "how many passes over them the fit took")
    kernel_error = param(
        "kernel_error",
        "the mean share of the kernel that the vectors leave unexplained",
    )
    at_ceiling = param(
        "at_ceiling", "whether max_landmarks kept that error above the aim"
    )

    def margin(self) -> Column:
        """Return a column expression that evaluates the decision function on ``features``."""
        vectors = np.array(self["vectors"])
        weights = np.array(self["weights"])
        return (
            kernel_sum(F.col("features"), vectors, weights, self["gamma"])
            + self["intercept"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("margin", self.margin()).withColumn(
            "predicted", F.expr("int(margin > 0)")
        )


class KernelMap(_KernelParams, Estimator):
    """Learns a low-dimensional Nystroem feature map for linear models. Its dot products approximate the kernel."""

    def _fit(self, dataset: DataFrame) -> KernelMapModel:
        with training_set(
            dataset.withColumn("label", F.lit(0)), self["seed"]
        ) as training:
            gamma, landmarks = self.kernel_for(training)
        return KernelMapModel(gamma=gamma, vectors=landmarks.points.tolist())


class KernelMapModel(ParamsStage, Model):
    """Adds ``mapped``: the kernel values between a row and the landmarks, whitened by the landmark Gram matrix."""

    gamma = param("gamma", "the kernel width")
    vectors = param("vectors", "the landmarks")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = np.array(self["vectors"])
        eigvals, eigvecs = np.linalg.eigh(gram_matrix(vectors, self["gamma"]))
        above_floor = eigvals > EIGENVALUE_FLOOR * eigvals[-1]
        # The symmetric inverse square root is invariant to eigenvector signs, which vary between machines.
        whitening = (
            eigvecs[:, above_floor]
            / np.sqrt(eigvals[above_floor])
            @ eigvecs[:, above_floor].T
        )
        mapped = kernel_projection(F.col("features"), vectors, whitening, self["gamma"])
        return dataset.withColumn("mapped", mapped)
