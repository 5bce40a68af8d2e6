"""Fit soft-margin kernel classifiers in a few Spark passes.

A classifier is a weighted sum of kernel values to m landmarks plus an unregularised intercept (Williams and Seeger,
2001). It minimises half its squared kernel norm plus C times the hinge loss over *all* rows. If every distinct
row is a landmark, this is the exact support vector machine.

The objective is minimised with Newton's method in the primal (Chapelle, 2007). Each pass aggregates the loss,
gradient and Hessian over the rows (`marginfold.ml.hinge`), then solves one (m + 1) x (m + 1) linear system. The
hinge loss is smoothed initially, and the smoothing decays between steps. This takes about five passes, compared
with a hundred or more for the gradient-based optimiser in ``LinearSVC``.
"""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from itertools import repeat
from typing import NamedTuple

import numpy as np

from marginfold.errors import ConvergenceError, InsufficientDataError
from marginfold.ml import hinge
from marginfold.ml.blas import matrix_pool
from marginfold.ml.kernel import exponent_weights, jittered_gram_matrix
from marginfold.ml.training_set import Moments, TrainingSet

logger = logging.getLogger(__name__)

NO_TEST_FOLD = 0

# Smoothing decays by this factor after the first step and after any step whose predicted gain is below the threshold.
SMOOTHING_DECAY = 0.25
SMOOTHING_GAIN_THRESHOLD = 0.1

# Relative damping added to the diagonal of the nearly singular Hessian to dominate its rounding errors.
DAMPING = {np.float64: 1e-12, np.float32: 2e-6}

# Single precision halves the cost of a pass. It is worthwhile above this landmark count, and accurate enough if the
# landmarks' kernel matrix has no eigenvalue below this threshold.
LARGE_LANDMARK_COUNT = 512
EIGENVALUE_THRESHOLD = 3e-4

# A full-data Hessian with this many landmarks has negligible cost, so sampling never reduces the cost below that.
SMALL_LANDMARK_COUNT = 12

# Rows with zero leverage retain this fraction of their sampling probability, because the intercept is unregularised.
IDLE_FRACTION = 1 / 16

# Passes with more Hessian entries than this run one at a time, so concurrent fits do not collect them all at once.
LARGE_PASS_CELLS = 1_000_000
_large_pass_lock = threading.Lock()


class SolverSettings(NamedTuple):
    """Convergence and Hessian sampling settings.

    A fit converges when the predicted relative gain of the next step is within ``tolerance``, and fails if that takes
    more than ``max_passes``.

    The loss and gradient always use all rows. The Hessian, which determines the steps and the predicted gain, uses a
    sample of ``hessian_rows`` distinct rows per landmark, downsampled further where a row's leverage times
    ``oversampling`` is below its sampling probability. Set ``hessian_rows`` to `NO_TEST_FOLD` (0) to use all rows.
    """

    smoothing: float = 0.02
    tolerance: float = 1e-3
    max_passes: int = 60
    hessian_rows: int = 32
    oversampling: float = 2.0


class Prior(NamedTuple):
    """The quadratic regularisation term of the objective: 0.5 * (w - centre)' curvature (w - centre)."""

    centre: np.ndarray
    curvature: np.ndarray


class Problem(NamedTuple):
    """Specification of one classifier to fit. If set, ``prior`` replaces the kernel norm as the regulariser."""

    c: float
    gamma: float
    landmarks: np.ndarray
    view: hinge.FoldView = hinge.FoldView()
    prior: Prior | None = None


class Solution(NamedTuple):
    """Result of a fit.

    ``weights`` holds one entry per landmark, followed by the intercept. ``n_correct`` counts correct predictions on
    the test fold.
    """

    weights: np.ndarray
    objective: float
    curvature: np.ndarray | None
    n_correct: int
    n_passes: int


def require_two_classes(moments: Moments) -> None:
    if moments.n_positive in (0, moments.n_rows):
        raise InsufficientDataError("The training rows have one class only.")


def solve(
    training: TrainingSet,
    problems: Sequence[Problem],
    settings: SolverSettings = SolverSettings(),
    keep_curvature: bool = True,
) -> list[Solution]:
    """Fit all problems in shared passes over the data. Raises `ConvergenceError` if any fails to converge.

    If ``keep_curvature`` is false, solutions omit the Hessian and no square matrix is retained between steps.
    """
    n_distinct = training.moments().n_distinct
    states = list(
        matrix_pool.map(
            lambda problem: _DescentState(
                problem, settings, n_distinct, keep_curvature
            ),
            problems,
        )
    )
    for n_passes in range(1, settings.max_passes + 1):
        _run_solver_pass(
            training, [state for state in states if not state.done], n_passes
        )
        n_done = sum(state.done for state in states)
        logger.debug(
            "Pass %d over %d distinct rows: %d of %d fits done",
            n_passes,
            n_distinct,
            n_done,
            len(states),
        )
        if n_done == len(states):
            return [state.best for state in states]
    raise ConvergenceError(
        f"The fit had not converged after {settings.max_passes} passes; raise max_passes."
    )


def _run_solver_pass(
    training: TrainingSet, states: list[_DescentState], n_passes: int
) -> None:
    n_cells = sum(len(state.problem.landmarks) ** 2 for state in states)
    with _large_pass_lock if n_cells > LARGE_PASS_CELLS else nullcontext():
        sums = hinge.sum_over_rows(
            training, {index: state.request() for index, state in enumerate(states)}
        )
        list(
            matrix_pool.map(
                _DescentState.advance,
                [states[index] for index in sums],
                sums.values(),
                repeat(n_passes),
            )
        )


def require_positive(**settings: float) -> None:
    if not all(0 < value < math.inf for value in settings.values()):
        raise ValueError(f"{' and '.join(settings)} must be positive and finite.")


class _DescentState:
    """Newton iteration state for a single problem."""

    def __init__(
        self,
        problem: Problem,
        settings: SolverSettings,
        n_distinct: int,
        keep_curvature: bool,
    ):
        self.problem = problem
        self.settings = settings
        self.keep_curvature = keep_curvature
        prior = self.prior()
        # A column of zeros gives exp(0) = 1 for every row, which serves as the intercept feature.
        self.exponents = np.pad(
            exponent_weights(problem.landmarks, problem.gamma), [(0, 0), (0, 1)]
        )
        self.iterates = [prior.centre]
        self.smoothings = [max(settings.smoothing, 1.0)]
        self.n_distinct, self.mean_bend = n_distinct, 0.5
        self.number_type = _select_dtype(prior, settings)
        self.best: Solution | None = None
        self.done = False

    def prior(self) -> Prior:
        """Return the problem's prior, defaulting to the kernel norm.

        The kernel norm is recomputed at each step to save memory, which costs less than the step itself.
        """
        return self.problem.prior or build_kernel_norm_prior(
            self.problem.landmarks, self.problem.gamma
        )

    def request(self) -> hinge.LossRequest:
        history = np.array(self.iterates), self.smoothings
        return hinge.LossRequest(
            self.exponents,
            self.problem.view,
            *history,
            self.thinning(),
            self.number_type,
            self.sharp,
        )

    @property
    def sharp(self) -> bool:
        return self.smoothings[-1] <= self.settings.smoothing

    def thinning(self) -> hinge.HessianSampling | None:
        if self.settings.hessian_rows == NO_TEST_FOLD:
            return None
        n_landmarks = len(self.problem.landmarks)
        target_rate = self.settings.hessian_rows * n_landmarks / self.n_distinct
        min_rate = SMALL_LANDMARK_COUNT / n_landmarks
        leverage_scale = self.settings.oversampling * self.problem.c
        return hinge.HessianSampling(
            max(target_rate, min_rate),
            self.mean_bend,
            leverage_scale,
            min(1, max(IDLE_FRACTION * target_rate, min_rate)),
        )

    def advance(self, sums: hinge.LossSums, n_passes: int) -> None:
        """Take a Newton step from the last iterate, or backtrack by halving the last step if the objective worsened."""
        weights = self.iterates[-1]
        smoothing = self.smoothings[-1]
        c = self.problem.c
        prior = self.prior()
        offset = weights - prior.centre
        prior_gradient = prior.curvature @ offset
        objective = offset @ prior_gradient / 2 + c * sums.loss
        if self.best and not objective <= self.best.objective:
            self.iterates[-1] = (weights + self.iterates[-2]) / 2
            return
        gradient = prior_gradient + c * sums.gradient
        hessian = sums.hessian()
        hessian *= c
        hessian += prior.curvature
        del prior
        hessian[np.diag_indices_from(hessian)] *= 1 + DAMPING[self.number_type]
        step = np.linalg.solve(hessian, gradient)
        predicted_gain = gradient @ step / 2 / objective
        self.done = self.sharp and predicted_gain <= self.settings.tolerance
        if self.best is None or predicted_gain < SMOOTHING_GAIN_THRESHOLD:
            smoothing = max(self.settings.smoothing, smoothing * SMOOTHING_DECAY)
        stored_hessian = hessian if self.keep_curvature else None
        self.best = Solution(
            weights, float(objective), stored_hessian, int(sums.n_correct), n_passes
        )
        self.mean_bend = sums.total_bend / self.n_distinct
        self.iterates.append(weights - step)
        self.smoothings.append(smoothing)


def _select_dtype(prior: Prior, settings: SolverSettings) -> type:
    norm_matrix = prior.curvature[:-1, :-1]
    if (
        settings.hessian_rows == NO_TEST_FOLD
        or len(norm_matrix) <= LARGE_LANDMARK_COUNT
    ):
        return np.float64
    shifted = norm_matrix.copy()
    shifted[np.diag_indices_from(shifted)] -= EIGENVALUE_THRESHOLD
    try:
        np.linalg.cholesky(shifted)
    except np.linalg.LinAlgError:
        return np.float64
    return np.float32


def build_kernel_norm_prior(landmarks: np.ndarray, gamma: float) -> Prior:
    return Prior(
        np.zeros(len(landmarks) + 1),
        np.pad(jittered_gram_matrix(landmarks, gamma), (0, 1)),
    )
