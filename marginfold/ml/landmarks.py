"""Landmark selection for the Nystroem kernel approximation.

Landmarks are k-means centres, which approximate a kernel much better than the same number of random rows (Zhang,
Tsang and Kwok, 2008). Only landmark selection uses a fixed-size sample; the subsequent fit uses every row.

The landmark count is determined by the *kernel error*: the mean fraction of a row's squared norm in the kernel
feature space that the landmarks cannot represent. Cross-validation folds, hyperparameter searches and final fits
all use this criterion.
"""

from __future__ import annotations

import logging
import math
import threading
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from marginfold.errors import DataError
from marginfold.ml.blas import matrix_pool
from marginfold.ml.kernel import (
    TILE_ROWS,
    exponent_weights,
    jittered_gram_matrix,
    rbf_kernel,
    to_matrix,
)
from marginfold.ml.training_set import TrainingSet
from marginfold.operators.sampling import SEED

logger = logging.getLogger(__name__)

AUTO = "auto"
MIN_LANDMARKS = 256
KMEANS_ITERATIONS = 4
ERROR_SAMPLE_ROWS = 256
MAX_CANDIDATE_BYTES = 512 * 1024 * 1024


class LandmarkConfig(NamedTuple):
    """Landmark selection settings.

    With 'auto', the count doubles until the kernel error is at most ``kernel_error``, up to ``max_landmarks``.
    """

    n_landmarks: int | str = AUTO
    max_landmarks: int = 2000
    kernel_error: float = 0.07
    candidates_per_landmark: int = 8
    seed: int = SEED

    @property
    def counts(self) -> list[int]:
        if self.n_landmarks != AUTO:
            return [int(self.n_landmarks)]
        n_doublings = math.ceil(math.log2(self.max_landmarks / MIN_LANDMARKS))
        return [
            *(MIN_LANDMARKS << step for step in range(n_doublings)),
            self.max_landmarks,
        ]

    @property
    def n_candidates(self) -> int:
        return self.counts[-1] * self.candidates_per_landmark + ERROR_SAMPLE_ROWS


class LandmarkCandidates(NamedTuple):
    """Feature vectors, duplicate counts and folds of the sampled distinct rows, sorted by ascending random draw."""

    points: np.ndarray
    weights: np.ndarray
    folds: np.ndarray
    draws: np.ndarray


class Landmarks(NamedTuple):
    """Selected landmarks. ``at_ceiling`` is true if ``max_landmarks``, not the error target, determined their count."""

    points: np.ndarray
    kernel_error: float
    at_ceiling: bool


def sample_candidates(training: TrainingSet, count: int) -> LandmarkCandidates:
    """Draw a priority sample (Duffield, Lund and Thorup, 2007) of at most ``count`` distinct rows.

    Pre-filtering to about twice that many rows prevents every task from returning ``count`` rows. The sample size
    is limited in bytes, which also bounds the size of the landmarks sent to tasks.
    """
    moments = training.moments()
    if min(count, moments.n_distinct) * moments.total.nbytes > MAX_CANDIDATE_BYTES:
        raise DataError(
            f"{count:,} vectors of {len(moments.total):,} numbers are too many; lower max_landmarks."
        )
    threshold = (2 * count + 50) / moments.n_distinct
    df = training.rows.selectExpr(
        "cast(features AS array<float>)", "weight", "fold", "draw / weight AS draw"
    )
    sample = (
        df.filter(F.col("draw") <= threshold).orderBy("draw").limit(count).toArrow()
    )
    scalar_columns = (sample[name].to_numpy() for name in ("weight", "fold", "draw"))
    return LandmarkCandidates(
        to_matrix(sample["features"].combine_chunks()), *scalar_columns
    )


class LandmarkCache:
    """Thread-safe cache that lazily computes the landmarks for each count in a `LandmarkConfig`."""

    def __init__(self, candidates: LandmarkCandidates, config: LandmarkConfig):
        self.candidates, self.rule = candidates, config
        self._placed: dict[tuple[int, int], np.ndarray] = {}
        self._locks = {count: threading.Lock() for count in config.counts}

    def choose(self, gamma: float) -> Landmarks:
        """Return the smallest landmark set that meets the error target for ``gamma``, or the largest if none does."""
        for count in self.rule.counts:
            error = self._error(count, gamma)
            if not (
                needs_more := error > self.rule.kernel_error
                and self.rule.n_landmarks == AUTO
            ):
                break
        else:
            logger.info(
                "With gamma %.3g, the most landmarks, %d, leave a kernel error of %.2f",
                gamma,
                count,
                error,
            )
        return Landmarks(
            self._placed_on(len(self.candidates.points), count), error, needs_more
        )

    def _error(self, count: int, gamma: float) -> float:
        """Estimate the kernel error on a holdout of the last candidates, which are the least frequent rows."""
        points = self.candidates.points
        if len(points) <= count:
            return 0.0
        n_train = len(points) - min(ERROR_SAMPLE_ROWS, math.ceil(len(points) / 4))
        holdout = points[n_train:].astype(float)
        landmarks = self._placed_on(n_train, count)
        return float(
            matrix_pool.submit(unexplained, holdout, landmarks, gamma).result().mean()
        )

    def _placed_on(self, n_available: int, count: int) -> np.ndarray:
        points, weights, _, draws = self.candidates
        size = min(n_available, count * self.rule.candidates_per_landmark)
        with self._locks[count]:
            if (size, count) not in self._placed:
                sample_weights = np.maximum(
                    weights[:size], 1 / draws[size - 1] if len(draws) > size else 1
                )
                future = matrix_pool.submit(
                    place_landmarks,
                    points[:size],
                    sample_weights,
                    count,
                    self.rule.seed,
                )
                self._placed[size, count] = future.result()
            return self._placed[size, count]


def unexplained(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return each point's kernel error, ranging from 0 at a landmark to 1 far from all landmarks."""
    values = rbf_kernel(points, exponent_weights(landmarks, gamma)).T
    coefficients = np.linalg.solve(jittered_gram_matrix(landmarks, gamma), values)
    return np.clip(1 - (values * coefficients).sum(axis=0), 0, 1)


def place_landmarks(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return up to ``count`` weighted k-means centres, or the distinct points if there are at most ``count``."""
    points, inverse_indices = np.unique(
        points.astype(np.float32), axis=0, return_inverse=True
    )
    points, weights = points.astype(float), np.bincount(
        inverse_indices.ravel(), weights
    )
    if len(points) <= count:
        return points
    centres = _init_kmeans_plus_plus(
        points, weights, count, np.random.default_rng(seed)
    )
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centres(points, centres)
        cluster_weights = np.bincount(assignments, weights)
        sums = np.column_stack(
            [np.bincount(assignments, weights * coordinate) for coordinate in points.T]
        )
        centres = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, using tiles to avoid materialising the full distance matrix."""
    half_norms = np.square(centres).sum(axis=1) / 2
    tiles = np.split(points, range(TILE_ROWS, len(points), TILE_ROWS))
    return np.concatenate(
        [(tile @ centres.T - half_norms).argmax(axis=1) for tile in tiles]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with weighted k-means++ (Arthur and Vassilvitskii, 2007).

    Points are sampled in proportion to their weight times their squared distance to the nearest chosen centre.
    """
    norms = np.square(points).sum(axis=1)
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < count:
        cumulative_weights = np.cumsum(sampling_weights)
        index = np.searchsorted(
            cumulative_weights, rng.random() * cumulative_weights[-1]
        )
        weighted_distances = weights * np.abs(
            norms + norms[index] - 2 * (points @ points[index])
        )
        sampling_weights = (
            np.minimum(sampling_weights, weighted_distances)
            if centre_indices
            else weighted_distances
        )
        centre_indices.append(index)
    return points[centre_indices]
