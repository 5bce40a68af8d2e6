"""The RBF kernel, exp(-gamma * squared distance), between DataFrame rows and a bounded set of vectors.

In Spark SQL this would be an interpreted loop over every row and vector; on Arrow batches it is a single matrix
product. The vectors are captured in the UDF closure that Spark broadcasts to tasks, so callers must limit their number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_ROWS = 384
RANKING_DECIMALS = 9

# Added to the diagonal of kernel matrices, which are nearly singular.
KERNEL_JITTER = 1e-8

NEIGHBOURS_TYPE = "array<struct<order: double, vector_id: bigint, similarity: double, contribution: double>>"


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _to_list_array(values: pa.Array, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )


def exponent_weights(vectors: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix that maps an augmented point (x, |x|^2, 1) to -gamma * its squared distance to each vector."""
    return gamma * np.vstack(
        [2 * vectors.T, -np.ones(len(vectors)), -np.square(vectors).sum(axis=1)]
    )


def rbf_kernel(
    points: np.ndarray, exponents: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute the kernel matrix, with one row per point and one column per column of `exponent_weights`."""
    augmented = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    values = np.matmul(augmented, exponents, out=out)
    return np.exp(values, out=values)


def gram_matrix(vectors: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the symmetric matrix of pairwise kernel values between the vectors."""
    values = rbf_kernel(vectors, exponent_weights(vectors, gamma))
    values = values + values.T
    return np.divide(values, 2, out=values)


def jittered_gram_matrix(vectors: np.ndarray, gamma: float) -> np.ndarray:
    """Return `gram_matrix` with `KERNEL_JITTER` added to the diagonal to make it invertible."""
    values = gram_matrix(vectors, gamma)
    values[np.diag_indices_from(values)] += KERNEL_JITTER
    return values


def _reduce_by_tile(
    batch: pa.Array, exponents: np.ndarray, reducer: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply the row-wise ``reducer`` to the batch's kernel values, in tiles that fit in the CPU cache.

    The last tile is padded because BLAS sums partial blocks in a different order, and identical rows should
    produce bitwise-identical results regardless of their position.
    """
    points = to_matrix(batch)
    padded = np.pad(points, [(0, -len(points) % TILE_ROWS), (0, 0)])
    tiles = np.split(padded, len(padded) // TILE_ROWS)
    buffer = np.empty((TILE_ROWS, exponents.shape[1]))
    return np.concatenate(
        [reducer(rbf_kernel(tile, exponents, buffer)) for tile in tiles]
    )[: len(points)]


def kernel_sum(
    features: Column, vectors: np.ndarray, weights: np.ndarray, gamma: float
) -> Column:
    """Return the weighted sum of the kernel values between each row and the vectors."""
    exponents = exponent_weights(vectors, gamma)

    @F.arrow_udf("double")
    def weighted_similarity(batch: pa.Array) -> pa.Array:
        return pa.array(
            _reduce_by_tile(batch, exponents, lambda values: values @ weights)
        )

    return weighted_similarity(features)


def kernel_projection(
    features: Column, vectors: np.ndarray, projection: np.ndarray, gamma: float
) -> Column:
    """Return each row's kernel values multiplied by ``projection``, as an array of floats."""
    exponents = exponent_weights(vectors, gamma)

    @F.arrow_udf("array<float>")
    def projected_similarity(batch: pa.Array) -> pa.Array:
        projected = _reduce_by_tile(
            batch, exponents, lambda values: (values @ projection).astype(np.float32)
        )
        return _to_list_array(pa.array(projected.ravel()), projection.shape[1])

    return projected_similarity(features)


def top_k_similar_vectors(
    features: Column,
    ids: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
    gamma: float,
    k: int,
) -> Column:
    """Return the ``k`` most similar vectors as an array of structs that sort by descending similarity.

    Similarities are rounded to nine decimals for ranking, with ties broken by lowest ID. ``ids`` must be ascending.
    """
    exponents = exponent_weights(vectors, gamma)
    k = min(k, len(ids))

    def select_top_k(values: np.ndarray) -> np.ndarray:
        scores = values.round(RANKING_DECIMALS)
        row_indices = np.arange(len(values))
        top_k = []
        for _ in range(k):
            best_indices = scores.argmax(axis=1)
            top_k.append(
                np.column_stack([best_indices, values[row_indices, best_indices]])
            )
            scores[row_indices, best_indices] = -1
        return np.stack(top_k, axis=1)

    @F.arrow_udf(NEIGHBOURS_TYPE)
    def most_similar(batch: pa.Array) -> pa.Array:
        indices, similarities = (
            _reduce_by_tile(batch, exponents, select_top_k).reshape(-1, 2).T
        )
        indices = indices.astype(np.intp)
        fields = [
            -similarities.round(RANKING_DECIMALS),
            ids[indices],
            similarities,
            weights[indices] * similarities,
        ]
        names = ["order", "vector_id", "similarity", "contribution"]
        return _to_list_array(
            pa.StructArray.from_arrays([pa.array(field) for field in fields], names), k
        )

    return most_similar(features)
