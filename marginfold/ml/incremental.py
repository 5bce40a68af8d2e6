"""A kernel classifier that trains incrementally on new rows without rereading previous data.

After a fit, the objective over all rows seen so far is summarised by its minimum and the Hessian at that minimum,
computed from every row. An update minimises this quadratic approximation plus the hinge loss of the new rows,
similar to recursive least squares.

An update may change the feature encoding and kernel width, and may add landmarks. The approximation is transferred
through the margins at the previous landmarks: for previously seen rows, the new model is treated as the model in
the previous basis that has the same margins at those landmarks.
"""

from __future__ import annotations

import base64

import numpy as np
from pyspark.sql import DataFrame

from marginfold.ml.kernel import exponent_weights, gram_matrix, rbf_kernel
from marginfold.ml.landmarks import Landmarks
from marginfold.ml.solver import (
    NO_TEST_FOLD,
    Prior,
    Problem,
    Solution,
    build_kernel_norm_prior,
    solve,
)
from marginfold.ml.stage import param
from marginfold.ml.svm import KernelSVC, KernelSVCModel
from marginfold.ml.training_set import training_set

# A point is added as a landmark if its residual kernel error exceeds this fraction of the allowed kernel error.
NOVELTY_THRESHOLD = 0.25


class IncrementalSVC(KernelSVC):
    """A `KernelSVC` that supports incremental model updates.

    The hinge loss stays heavily smoothed so that the stored Hessian remains valid for previously seen rows
    after the weights change.
    """

    defaults = {**KernelSVC.defaults, "smoothing": 0.5, "hessian_rows": NO_TEST_FOLD}

    def model_of(
        self, problem: Problem, solution: Solution, landmarks: Landmarks, n_fitted: int
    ) -> IncrementalSVCModel:
        base_params = (
            super().model_of(problem, solution, landmarks, n_fitted).settings()
        )
        return IncrementalSVCModel(
            curvature=base64.b64encode(solution.curvature.astype("<f8")).decode(),
            **base_params,
        )

    def update(
        self,
        model: IncrementalSVCModel,
        encoded_df: DataFrame,
        reencoded_vectors: np.ndarray | None = None,
    ) -> IncrementalSVCModel:
        """Return a new model updated with the given rows, which may all belong to one class.

        If the rows use a different encoding from the model, ``reencoded_vectors`` must hold the model's vectors in
        the new encoding. If ``gamma`` is 'scale', the model's existing gamma is reused.
        """
        existing = (
            np.array(model["vectors"])
            if reencoded_vectors is None
            else reencoded_vectors
        )
        gamma = self.gamma_or(model["gamma"])
        with training_set(encoded_df, self["seed"]) as training:
            _, candidates = self.copy({self.gamma: gamma}).kernel_for(training)
            landmarks = self._joined(existing, candidates, gamma)
            prior = _transfer_prior(model, existing, landmarks.points, gamma)
            problem = Problem(model["c"], gamma, landmarks.points, prior=prior)
            [solution] = solve(training, [problem], self.solver_settings())
            return self.model_of(
                problem,
                solution,
                landmarks,
                model["n_fitted"] + training.moments().n_rows,
            )

    def _joined(
        self, existing: np.ndarray, candidates: Landmarks, gamma: float
    ) -> Landmarks:
        """Merge existing landmarks with novel candidates, reselecting from both if ``max_landmarks`` is exceeded."""
        pool = np.vstack([existing, candidates.points])
        tolerance = NOVELTY_THRESHOLD * self["kernel_error"]
        pivots = _select_pivots(gram_matrix(pool, gamma), len(existing), tolerance)
        exceeds_limit = len(pivots) > self["max_landmarks"]
        if exceeds_limit:
            pivots = _select_pivots(gram_matrix(pool, gamma), 0, tolerance)[
                : self["max_landmarks"]
            ]
        return Landmarks(
            pool[pivots],
            candidates.kernel_error,
            candidates.at_ceiling or exceeds_limit,
        )


class IncrementalSVCModel(KernelSVCModel):
    curvature = param(
        "curvature",
        "the objective's second derivatives in weights and intercept, as base64 doubles",
    )


def _select_pivots(kernel: np.ndarray, n_fixed: int, tolerance: float) -> list[int]:
    """Select point indices by pivoted Cholesky decomposition.

    Takes the first ``n_fixed`` points, then adds the point with the largest residual until none exceeds ``tolerance``.
    """
    factors = np.zeros(kernel.shape)
    residuals = np.ones(len(kernel))
    pivots = []
    while len(pivots) < n_fixed or residuals.max() > tolerance:
        pivot = len(pivots) if len(pivots) < n_fixed else int(residuals.argmax())
        if residuals[pivot] > 1e-6:
            prev_factors = factors[: len(pivots)]
            factors[len(pivots)] = (
                kernel[pivot] - prev_factors[:, pivot] @ prev_factors
            ) / np.sqrt(residuals[pivot])
            residuals -= np.square(factors[len(pivots)])
        residuals[pivot] = 0
        pivots.append(pivot)
    return pivots


def _transfer_prior(
    model: IncrementalSVCModel,
    existing: np.ndarray,
    landmarks: np.ndarray,
    gamma: float,
) -> Prior:
    """Express the previous rows' quadratic loss in the new landmark basis and add that basis's kernel norm."""
    weights = np.append(model["weights"], model["intercept"])
    hessian = np.frombuffer(base64.b64decode(model["curvature"]), "<f8").reshape(
        len(weights), -1
    )
    old_norm = build_kernel_norm_prior(
        np.array(model["vectors"]), model["gamma"]
    ).curvature
    new_to_old = np.zeros((len(weights), len(landmarks) + 1))
    cross_kernel = rbf_kernel(existing, exponent_weights(landmarks, gamma))
    new_to_old[:-1, :-1] = np.linalg.solve(old_norm[:-1, :-1], cross_kernel)
    new_to_old[-1, -1] = 1
    # Transform the Hessian's square root so the loss stays convex even if the mapping is ill-conditioned.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian - old_norm)
    hessian_sqrt = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T @ new_to_old
    new_hessian = (
        build_kernel_norm_prior(landmarks, gamma).curvature
        + hessian_sqrt.T @ hessian_sqrt
    )
    return Prior(
        np.linalg.solve(new_hessian, new_to_old.T @ (hessian @ weights)), new_hessian
    )
