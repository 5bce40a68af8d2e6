"""Aggregate the smoothed hinge loss and its derivatives for multiple classifiers in a single Spark pass.

A row with margin violation u = 1 - margin has loss (u + sqrt(u^2 + h^2)) / 2, which converges to the hinge loss as
the smoothing h tends to 0. Plain Newton steps overshoot near the kink, so this module uses the primal-dual
curvature of Chan, Golub and Mulet (1999), called ``bend`` in field names. It requires a dual variable per row,
which tasks recompute from the previous iterates instead of storing. Each pass is therefore stateless and can be
retried on any executor.

The loss and gradient determine the minimum, so they are summed over all rows. The Hessian only affects the steps
towards it and is far more expensive per row. A request can therefore use an unbiased estimate based on the
highest-curvature rows and a seeded sample of the rest; see `HessianSampling`.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.ml.kernel import rbf_kernel, to_matrix
from marginfold.ml.training_set import TrainingSet
from marginfold.runtime import run_in_parallel

BLOCK_ROWS = 512
FAN_IN = 32
COLLECTED_BYTES = 64 * 1024 * 1024
MAX_BUFFER_BYTES = 128 * 1024 * 1024

_PACKED_SCHEMA = "request int, totals binary, triangle binary"


class FoldView(NamedTuple):
    """A classifier's feature scaling, ``(features - shift) * factor``, and the ``test_fold`` held out from training."""

    shift: np.ndarray | float = 0.0
    factor: np.ndarray | float = 1.0
    test_fold: int | None = None


class HessianSampling(NamedTuple):
    """Importance sampling parameters for the Hessian. Sampled rows are weighted by their inverse probability.

    The base probability is ``share``, scaled up for rows whose curvature exceeds ``mean_bend``. With kernel norm
    regularization, a row's leverage score is at most C times its curvature (Alaoui and Mahoney, 2015), so the
    probability is capped at ``per_bend`` times the curvature. The cap is never lower than ``least_share``. As a
    result, rows far from the margin are rarely sampled.
    """

    share: float
    mean_bend: float
    per_bend: float
    least_share: float

    def chances(self, curvatures: np.ndarray) -> np.ndarray:
        max_probabilities = np.clip(self.per_bend * curvatures, self.least_share, 1)
        return np.minimum(
            max_probabilities, self.share * np.maximum(1, curvatures / self.mean_bend)
        )


class LossRequest(NamedTuple):
    """A request for the loss sums at the last of a classifier's ``iterates``, each of which has its own smoothing.

    Kernel values and their products use ``number_type``; distances and running sums always use float64. The Hessian
    covers all training rows unless ``thinning`` is set. The test fold is scored only if ``may_end`` is set, meaning
    this could be the final iteration.
    """

    exponents: np.ndarray
    view: FoldView
    iterates: np.ndarray
    smoothings: list[float]
    thinning: HessianSampling | None
    number_type: type
    may_end: bool


class LossSums(NamedTuple):
    """Aggregated results for one request.

    ``n_correct`` covers the test fold and the other fields cover the training rows. ``triangle`` is the lower
    triangle of the Hessian.
    """

    n_correct: float
    loss: float
    total_bend: float
    gradient: np.ndarray
    triangle: np.ndarray

    def hessian(self) -> np.ndarray:
        """Allocate and return the full Hessian, which uses up to four times the memory of the triangle."""
        lower_mask = np.tri(len(self.gradient), dtype=bool)
        hessian = np.empty(lower_mask.shape)
        hessian[lower_mask] = hessian.T[lower_mask] = self.triangle
        return hessian


class _PackedSums(NamedTuple):
    """`LossSums` packed for transfer: the Hessian's lower ``triangle``, and all other fields in one flat array."""

    totals: np.ndarray
    triangle: np.ndarray


def sum_over_rows(
    training: TrainingSet, requests: dict[int, LossRequest]
) -> dict[int, LossSums]:
    """Compute the loss sums for all requests in a single pass.

    By default, each task evaluates every request on its partition. If the resulting Hessians would be larger than
    the input rows, the tasks are split among the requests instead, so each reads more rows and returns one Hessian.
    """
    moments = training.moments()
    bytes_per_task = moments.n_distinct * moments.total.nbytes / training.n_tasks
    if _estimate_result_bytes(requests) <= max(
        bytes_per_task * len(requests), COLLECTED_BYTES / training.n_tasks
    ):
        return _tree_aggregate(
            training.rows, training.n_tasks, requests, COLLECTED_BYTES
        )
    n_tasks = max(1, training.n_tasks // len(requests))
    coalesced_df = training.rows.coalesce(n_tasks)
    bytes_per_request = COLLECTED_BYTES // len(requests)
    jobs = [
        partial(
            _tree_aggregate, coalesced_df, n_tasks, {key: request}, bytes_per_request
        )
        for key, request in requests.items()
    ]
    return dict(ChainMap(*run_in_parallel(coalesced_df.sparkSession, jobs)))


def _estimate_result_bytes(requests: dict[int, LossRequest]) -> int:
    return sum(4 * request.exponents.shape[1] ** 2 for request in requests.values())


def _tree_aggregate(
    table: DataFrame, n_tasks: int, requests: dict[int, LossRequest], most_bytes: int
) -> dict[int, LossSums]:
    """Merge per-partition sums, `FAN_IN` at a time, until they are few and small enough to collect to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulators = {
            key: _LossAccumulator(request, MAX_BUFFER_BYTES // len(requests))
            for key, request in requests.items()
        }
        for batch in batches:
            rows = _RowBatch(
                to_matrix(batch["features"]),
                *(batch[name].to_numpy() for name in _RowBatch._fields[1:]),
            )
            for acc in accumulators.values():
                acc.add(rows)
        yield from _to_arrow_table(
            {key: acc.packed() for key, acc in accumulators.items()}
        ).to_batches()

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        return _to_arrow_table(_sum_by_request(group, requests)).append_column(
            "part", group["part"][:1]
        )

    sums_df = table.mapInArrow(aggregate_partition, _PACKED_SCHEMA)
    n_partitions = n_tasks
    partition_expr = "spark_partition_id()"
    while n_partitions > np.clip(
        most_bytes // _estimate_result_bytes(requests), 1, FAN_IN
    ):
        grouped = sums_df.withColumn(
            "part", F.expr(f"{partition_expr} DIV {FAN_IN}")
        ).groupBy("request", "part")
        sums_df = grouped.applyInArrow(
            merge_partial_sums, f"{_PACKED_SCHEMA}, part bigint"
        )
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partition_expr = "part"
    return {
        key: _unpack(packed)
        for key, packed in _sum_by_request(sums_df.toArrow(), requests).items()
    }


def _to_arrow_table(sums: dict[int, _PackedSums]) -> pa.Table:
    columns = {
        name: [getattr(packed, name).tobytes() for packed in sums.values()]
        for name in _PackedSums._fields
    }
    return pa.table({"request": pa.array(list(sums), pa.int32()), **columns})


def _sum_by_request(
    table: pa.Table, requests: dict[int, LossRequest]
) -> dict[int, _PackedSums]:
    keys = table["request"].to_pylist()

    def sum_column(key: int, column: str, dtype: type) -> np.ndarray:
        partial_sums = [
            np.frombuffer(value.as_buffer(), dtype)
            for row_key, value in zip(keys, table[column])
            if row_key == key
        ]
        if len(partial_sums) == 1:
            return partial_sums[0]
        total = np.zeros(len(partial_sums[0]))
        for partial_sum in partial_sums:
            total += partial_sum
        return total.astype(dtype, copy=False)

    return {
        key: _PackedSums(
            sum_column(key, "totals", np.float64),
            sum_column(key, "triangle", requests[key].number_type),
        )
        for key in dict.fromkeys(keys)
    }


def _unpack(packed: _PackedSums) -> LossSums:
    scalars, gradient = np.split(packed.totals, [3])
    return LossSums(*scalars, gradient, packed.triangle)


class _RowBatch(NamedTuple):
    """A batch of `TrainingSet` rows, stored as one NumPy array per column."""

    features: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    fold: np.ndarray
    draw: np.ndarray

    def blocks(self, mask: np.ndarray) -> Iterator[_RowBatch]:
        indices = np.flatnonzero(mask)
        for start in range(0, len(indices), BLOCK_ROWS):
            yield _RowBatch(
                *(column[indices[start : start + BLOCK_ROWS]] for column in self)
            )


class _OuterProductAccumulator:
    """Accumulates weighted outer products.

    Rows are buffered because, for small batches, updating the sum costs more than the matrix multiplication.
    """

    def __init__(self, size: int, dtype: type, buffer_bytes: int):
        n_rows = min(4 * size, buffer_bytes // (size * np.dtype(dtype).itemsize))
        self._sum = np.zeros((size, size))
        self._n_waiting = 0
        self._waiting = np.empty((max(BLOCK_ROWS, n_rows), size), dtype)

    def add(self, rows: np.ndarray, weights: np.ndarray) -> None:
        if self._n_waiting + len(rows) > len(self._waiting):
            self.total()
        sqrt_weights = np.sqrt(weights).astype(rows.dtype)
        np.multiply(
            rows,
            sqrt_weights[:, None],
            out=self._waiting[self._n_waiting :][: len(rows)],
        )
        self._n_waiting += len(rows)

    def total(self) -> np.ndarray:
        buffered_rows, self._n_waiting = self._waiting[: self._n_waiting], 0
        self._sum += buffered_rows.T @ buffered_rows
        return self._sum


class _LossAccumulator:
    """Accumulates one request's sums within a task. Each row's kernel values are computed once and reused."""

    def __init__(self, request: LossRequest, buffer_bytes: int):
        size = request.exponents.shape[1]
        self.request = request
        self.n_correct = 0
        self.loss = 0.0
        self.total_bend = 0.0
        self.gradient = np.zeros(size)
        self.hessian = _OuterProductAccumulator(size, request.number_type, buffer_bytes)
        self._scratch = np.empty((BLOCK_ROWS, size), request.number_type)
        self._iterates = request.iterates.astype(request.number_type)

    def add(self, rows: _RowBatch) -> None:
        request = self.request
        is_test = rows.fold == request.view.test_fold
        for block in rows.blocks(is_test & request.may_end):
            margins = self._basis(block) @ self._iterates[-1]
            self.n_correct += block.weight @ ((margins > 0) == block.label)

        for block in rows.blocks(~is_test):
            basis = self._basis(block)
            curvatures = self._add_loss(block, basis)
            if request.thinning:
                probabilities = request.thinning.chances(curvatures)
                is_sampled = block.draw <= probabilities
                basis = basis[is_sampled]
                curvatures = (curvatures / probabilities)[is_sampled]
            self.hessian.add(basis, curvatures)

    def packed(self) -> _PackedSums:
        triangle = self.hessian.total()[np.tri(len(self.gradient), dtype=bool)].astype(
            self.request.number_type
        )
        return _PackedSums(
            np.concatenate(
                [[self.n_correct, self.loss, self.total_bend], self.gradient]
            ),
            triangle,
        )

    def _basis(self, block: _RowBatch) -> np.ndarray:
        view = self.request.view
        scaled_features = (block.features - view.shift) * view.factor
        return rbf_kernel(
            scaled_features,
            self.request.exponents,
            self._scratch[: len(scaled_features)],
        )

    def _add_loss(self, block: _RowBatch, basis: np.ndarray) -> np.ndarray:
        """Accumulate the block's loss and gradient, and return each row's weighted curvature."""
        signs = 2.0 * block.label - 1
        violations = 1 - signs * (self._iterates @ basis.T)
        slope = curvature = prev_violation = 0.0
        for violation, smoothing in zip(violations, self.request.smoothings):
            dual = np.clip(slope + 2 * curvature * (violation - prev_violation), -1, 1)
            smoothed_abs = np.sqrt(violation * violation + smoothing * smoothing)
            slope = violation / smoothed_abs
            prev_violation = violation
            curvature = (1 - dual * slope) / (2 * smoothed_abs)
        self.loss += block.weight @ (violation + smoothed_abs) / 2
        self.gradient -= (block.weight * signs * (1 + slope) / 2).astype(
            basis.dtype
        ) @ basis
        self.total_bend += curvature.sum()
        return block.weight * curvature
