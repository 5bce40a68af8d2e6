"""Encoded training data, deduplicated and cached once for repeated passes during fitting and tuning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.errors import DataError, InsufficientDataError
from marginfold.ml import blas
from marginfold.operators.sampling import SEED
from marginfold.runtime import (
    cached,
    collect_at_most,
    materialize,
    repartition_small_scan,
)

# Each task sends one Hessian per pass, so small tasks add overhead, while large ones are expensive to retry.
MIN_TASK_ROWS = 3_000
MAX_TASK_ROWS = 2_000_000
MAX_TASK_BYTES = 256 * 1024 * 1024
# Size of a cached row, excluding its features.
ROW_BYTES = 48
# Coalescing can leave partitions heavily skewed. Above this row count, repartitioning is worth the shuffle.
EVEN_ROWS = 200_000
MAX_MOMENT_ROWS = 2_000_000


class Moments(NamedTuple):
    """Mergeable summary statistics. Each array has one entry per feature dimension."""

    n_rows: int
    n_distinct: int
    n_positive: int
    total: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merge(self, other: Moments) -> Moments:
        sums = (left + right for left, right in zip(self[:-2], other[:-2]))
        return Moments(
            *sums, np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        )

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.n_rows

    @property
    def variance(self) -> np.ndarray:
        variance = np.maximum(self.squares / self.n_rows - np.square(self.mean), 0)
        return np.where(self.low < self.high, variance, 0)


def compute_pooled_variance(mean: np.ndarray, variance: np.ndarray) -> float:
    """Compute the variance over all elements of a matrix from its per-column means and variances."""
    return float(variance.mean() + mean.var())


def compute_scale_gamma(mean: np.ndarray, variance: np.ndarray) -> float:
    """Compute the default gamma: 1 / (number of features * pooled variance), or 1 if that variance is zero."""
    pooled_variance = compute_pooled_variance(mean, variance)
    return 1 / (len(mean) * pooled_variance) if pooled_variance > 0 else 1.0


class TrainingSet:
    """Training rows deduplicated on (``features``, ``label``, ``fold``), in at most ``n_tasks`` partitions.

    Each row has its occurrence count as ``weight`` and a seeded pseudo-random ``draw`` between 0 and 1.
    Create instances with `training_set`.
    """

    def __init__(self, distinct_df: DataFrame, cache_stack: ExitStack):
        self._by_fold = _compute_moments_by_fold(distinct_df)
        n_distinct = self.moments().n_distinct
        n_cores = distinct_df.sparkSession.sparkContext.defaultParallelism
        parallelism = min(n_cores, max(2, math.ceil(n_distinct / MIN_TASK_ROWS)))
        n_waves = math.ceil(
            n_distinct
            * (self.moments().total.nbytes + ROW_BYTES)
            / MAX_TASK_BYTES
            / parallelism
        )
        self.n_tasks = max(parallelism * n_waves, math.ceil(n_distinct / MAX_TASK_ROWS))
        if self.n_tasks > parallelism or n_distinct > EVEN_ROWS:
            self.rows = cache_stack.enter_context(
                cached(distinct_df.repartition(self.n_tasks, "draw"), eager=True)
            )
            distinct_df.unpersist()
        else:
            self.rows = distinct_df.coalesce(self.n_tasks)

    def fold_sizes(self) -> dict[int, int]:
        return {fold: moments.n_rows for fold, moments in self._by_fold.items()}

    def moments(self, without_fold: int | None = None) -> Moments:
        """Return summary statistics for all rows, optionally excluding one fold."""
        fold_moments = [
            moments
            for fold, moments in sorted(self._by_fold.items())
            if fold != without_fold
        ]
        return reduce(Moments.merge, fold_moments)


@contextmanager
def training_set(
    encoded: DataFrame, seed: int = SEED, for_tuning: bool = False
) -> Iterator[TrainingSet]:
    """Yield the deduplicated ``features`` and ``label`` rows, cached for the duration of the context.

    Duplicates are aggregated before the shuffle, so a very frequent vector causes no skew. Fitting the weighted
    rows is equivalent to fitting the originals. With ``for_tuning``, rows keep their ``fold``. Tuning reads them
    many times, so they are also written to shared storage: losing an executor then costs only a re-read.
    """
    label = "if(label IN (0, 1), int(label), raise_error('Every label must be 0 or 1')) AS label"
    # Hash in single precision so that rounding errors in the means, which vary with partitioning, do not affect it.
    row_hash = f"xxhash64({seed}, cast(features AS array<float>), label, fold)"
    distinct_df = (
        encoded.selectExpr(
            "cast(features AS array<double>)",
            label,
            "fold" if for_tuning else "0 AS fold",
        )
        .groupBy("features", "label", "fold")
        .agg(
            F.expr("count(*) AS weight"),
            F.expr(f"{row_hash} / pow(2, 64) + 0.5 AS draw"),
        )
    )
    with blas.single_threaded(), ExitStack() as cache_stack:
        cached_df = cache_stack.enter_context(
            cached(
                repartition_small_scan(materialize(distinct_df), reused=True)
                if for_tuning
                else distinct_df
            )
        )
        yield TrainingSet(cached_df, cache_stack)


def _compute_moments_by_fold(distinct_df: DataFrame) -> dict[int, Moments]:
    feature_stats_df = (
        distinct_df.selectExpr(
            "fold", "label", "weight", "posexplode_outer(features) AS (place, x)"
        )
        .fillna({"place": 0, "x": math.nan})
        .groupBy("fold", "place")
        .agg(
            F.expr("array(sum(weight), count(*), sum(weight * label)) AS counts"),
            F.expr(
                "array(sum(weight * x), sum(weight * x * x), min(x), max(x)) AS numbers"
            ),
        )
    )
    rows = sorted(
        collect_at_most(
            feature_stats_df, MAX_MOMENT_ROWS, "places in the folds' feature vectors"
        )
    )
    if not rows:
        raise InsufficientDataError("There are no rows to fit.")
    moments_by_fold = {}
    for fold in {row.fold for row in rows}:
        fold_rows = [row for row in rows if row.fold == fold]
        stats = np.array([row.numbers for row in fold_rows], dtype=float)
        if not np.isfinite(stats).all() or fold_rows[0].counts != fold_rows[-1].counts:
            raise DataError("Feature vectors must be finite and equally long.")
        moments_by_fold[fold] = Moments(*fold_rows[0].counts, *stats.T)
    return moments_by_fold
