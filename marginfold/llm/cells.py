"""Inverted file (IVF) index using spherical k-means (Dhillon and Modha, 2001), fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 8
MAX_MATMUL_ENTRIES = 2_000_000
CALIBRATION_ROWS = 2000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalise non-zero rows to unit length, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _iter_cosine_blocks(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    block_size = max(1, MAX_MATMUL_ENTRIES // len(centroids))
    for start in range(0, max(len(vectors), 1), block_size):
        yield vectors[start : start + block_size] @ centroids.T


@dataclass(frozen=True)
class IVFIndex:
    """Assigns each vector to its ``n_probes`` nearest cells, so pairs that span a cell boundary are still compared."""

    centres: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, threshold: float, recall: float
    ) -> IVFIndex:
        """Fit centroids on shuffled unit vectors and calibrate ``n_probes`` to reach the target ``recall``.

        Held-out vectors must reach the target on two sets of pairs: their true neighbours in the sample, found by
        brute force, and synthetic neighbours whose cosine similarity is exactly ``threshold``.
        """
        n_holdout = min(CALIBRATION_ROWS, len(sample) // 4)
        centroids = _fit_kmeans(sample[n_holdout:], n_cells, threshold)
        if not n_holdout or sample.shape[1] == 1:
            return cls(centroids, len(centroids))
        holdout = sample[:n_holdout]
        rng = np.random.default_rng(0)
        pair_sets = [
            (holdout, _rotate_randomly(holdout, threshold, rng)),
            _sample_true_pairs(holdout, sample[n_holdout:], threshold, rng),
        ]
        return cls(
            centroids,
            max(
                _estimate_n_probes(*pair, centroids, recall)
                for pair in pair_sets
                if len(pair[0])
            ),
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the ``n_probes`` nearest cells, with one row per unit vector."""
        ranked = (
            np.argpartition(-block, self.n_probes - 1)
            for block in _iter_cosine_blocks(vectors, self.centres)
        )
        return np.vstack([block[:, : self.n_probes].copy() for block in ranked])


def _fit_kmeans(vectors: np.ndarray, n_cells: int, threshold: float) -> np.ndarray:
    """Run spherical k-means, merging near-duplicate centroids so they do not split a group of near-duplicates."""
    centroids = vectors[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [block.argmax(axis=1) for block in _iter_cosine_blocks(vectors, centroids)]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = l2_normalize(sums[non_empty])
        first_match = [
            (block >= threshold - 1e-9).argmax(axis=1)
            for block in _iter_cosine_blocks(centroids, centroids)
        ]
        centroids = centroids[np.concatenate(first_match) == np.arange(len(centroids))]
    return centroids


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _sample_true_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample uniformly from all (left, right) pairs with a cosine similarity of at least ``threshold``."""
    n_matches = np.concatenate(
        [(block >= threshold).sum(axis=1) for block in _iter_cosine_blocks(left, right)]
    )
    sampled = (
        rng.choice(left, CALIBRATION_ROWS, p=n_matches / n_matches.sum())
        if n_matches.any()
        else left[:0]
    )
    random_scores = (
        (block >= threshold) * rng.random(block.shape)
        for block in _iter_cosine_blocks(sampled, right)
    )
    return (
        sampled,
        right[np.concatenate([block.argmax(axis=1) for block in random_scores])],
    )


def _estimate_n_probes(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    required_probes = [
        np.maximum(
            (-left_block).argsort().argsort(), (-right_block).argsort().argsort()
        ).min(axis=1)
        + 1
        for left_block, right_block in zip(
            _iter_cosine_blocks(left, centroids), _iter_cosine_blocks(right, centroids)
        )
    ]
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
