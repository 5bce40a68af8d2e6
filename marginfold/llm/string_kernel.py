"""The gap-weighted subsequence kernel of Lodhi et al. (2002), evaluated between words and a small set of landmarks.

A word is represented as a vector of its three-character subsequences, each weighted by ``DECAY`` to the power of
its span. Inserting a character only widens some spans, so ``idxiot`` remains similar to ``idiot``. The kernel is
the cosine similarity of two such vectors, cubed so that weak similarities from benign words do not accumulate.

Subsequences that skip more than ``MAX_GAPS`` characters carry little weight but dominate the cost, so they are
excluded from the kernel (lambda pruning, Seewald and Kleedorfer, 2007).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

SUBSEQUENCE_LENGTH = 3
DECAY = 0.8
MAX_GAPS = 3
CODE_POINT_BITS = 21
SUBSEQUENCES_PER_BLOCK = 10_000


def _iter_subsequence_blocks(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, integer-encoded subsequences and normalized weights for blocks of equal-length words.

    Words are padded with a space on each side, so short words have a subsequence and word boundaries contribute.
    """
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word) + 2].append(index)
    for length, indices in indices_by_length.items():
        positions = np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH)))
        positions = positions[
            positions[:, -1] - positions[:, 0] < SUBSEQUENCE_LENGTH + MAX_GAPS
        ]
        weights = DECAY ** (positions[:, -1] - positions[:, 0])
        for block in np.array_split(
            indices,
            min(
                len(indices),
                1 + len(indices) * len(positions) // SUBSEQUENCES_PER_BLOCK,
            ),
        ):
            encoded_words = "".join(
                [f" {words[index]} " for index in block.tolist()]
            ).encode("utf-32-le")
            code_points = (
                np.frombuffer(encoded_words, "<u4").reshape(-1, length).astype(np.int64)
            )
            keys = sum(
                (code_points << CODE_POINT_BITS * i)[:, positions[:, i]]
                for i in range(SUBSEQUENCE_LENGTH)
            )
            order = keys.argsort(axis=1)
            keys = np.take_along_axis(keys, order, axis=1)
            yield block, keys, weights[order] / _compute_norms(keys, weights[order])[
                :, None
            ]


def _compute_norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's vector, summing the weights of duplicate keys. Keys must be sorted per word."""
    is_new_key = np.diff(keys, prepend=-1) > 0
    key_weights = np.add.reduceat(weights.ravel(), np.flatnonzero(is_new_key))
    n_distinct = is_new_key.sum(axis=1)
    return np.sqrt(
        np.add.reduceat(np.square(key_weights), np.cumsum(n_distinct) - n_distinct)
    )


class LandmarkKernel:
    """A kernel backed by a sorted inverted index, so a word is compared only with landmarks sharing a subsequence."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = tuple(landmarks)
        postings = defaultdict(float)
        for block, keys, weights in _iter_subsequence_blocks(landmarks):
            for landmark_id, landmark_keys, landmark_weights in zip(
                block.tolist(), keys.tolist(), weights.tolist()
            ):
                for key, weight in zip(landmark_keys, landmark_weights):
                    postings[key, landmark_id] += weight
        sorted_postings = sorted(postings)
        self.owners = np.array(
            [landmark_id for _, landmark_id in sorted_postings], np.int64
        )
        self.weights = np.array([postings[posting] for posting in sorted_postings])
        keys = np.array([*(key for key, _ in sorted_postings), np.iinfo(np.int64).max])
        self.keys, self.starts, self.counts = np.unique(
            keys, return_index=True, return_counts=True
        )

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of word indices with their kernel values against each landmark. Words must be non-empty."""
        n_landmarks = len(self.landmarks)
        for block, keys, weights in _iter_subsequence_blocks(words):
            key_indices = np.searchsorted(self.keys, keys)
            is_match = self.keys[key_indices] == keys
            starts = self.starts[key_indices[is_match]]
            counts = self.counts[key_indices[is_match]]
            posting_indices = np.repeat(
                starts - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            output_indices = (
                np.repeat(np.nonzero(is_match)[0] * n_landmarks, counts)
                + self.owners[posting_indices]
            )
            products = (
                np.repeat(weights[is_match], counts) * self.weights[posting_indices]
            )
            cosines = np.bincount(
                output_indices, products, len(block) * n_landmarks
            ).reshape(len(block), n_landmarks)
            yield block, cosines * np.square(cosines)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        kernel_matrix = np.zeros((len(words), len(self.landmarks)), np.float32)
        for indices, block in self.blocks(words):
            kernel_matrix[indices] = block
        return kernel_matrix

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix, which maps kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-5
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
