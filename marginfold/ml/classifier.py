"""End-to-end cleaning, encoding and classification pipeline for any DataFrame with known column roles."""

from __future__ import annotations

import hashlib
import logging
import time
from typing import Any, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.ml.cleaning import Cleaner
from marginfold.ml.encoding import Encoder
from marginfold.ml.svm import KernelSVC, KernelSVCModel
from marginfold.operators.validation import is_valid, filter_valid_rows
from marginfold.roles import ColumnRoles
from marginfold.runtime import create_small_dataframe

logger = logging.getLogger(__name__)

FIT_SCHEMA = (
    "c double, gamma double, n_fitted bigint, n_vectors int, n_passes int, fit_seconds double, "
    "kernel_error double, at_ceiling boolean"
)


class FitResult(NamedTuple):
    """A fitted pipeline whose last stage is the classifier, and its training time."""

    model: PipelineModel
    seconds: float

    @property
    def svm(self) -> KernelSVCModel:
        return self.model.stages[-1]

    def record(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame summarizing the fit."""
        svm = self.svm
        row = (
            svm["c"],
            svm["gamma"],
            svm["n_fitted"],
            len(svm["vectors"]),
            svm["n_passes"],
            self.seconds,
        )
        return create_small_dataframe(
            spark, [(*row, svm["kernel_error"], svm["at_ceiling"])], FIT_SCHEMA
        )


def build_classifier_pipeline(roles: ColumnRoles, **svm_params: Any) -> Pipeline:
    """Build a pipeline that takes valid raw rows with a ``label`` and outputs ``margin`` and ``predicted``."""
    return Pipeline(
        stages=[
            Cleaner.for_roles(roles),
            Encoder.for_roles(roles),
            KernelSVC(**svm_params),
        ]
    )


def _timed_fit(pipeline: Pipeline, train_df: DataFrame) -> FitResult:
    start_time = time.perf_counter()
    model = pipeline.fit(train_df)
    result = FitResult(model, time.perf_counter() - start_time)
    logger.info(
        "Fitted %d rows in %d passes and %.1f s",
        result.svm["n_fitted"],
        result.svm["n_passes"],
        result.seconds,
    )
    return result


def fit_raw(valid_df: DataFrame, roles: ColumnRoles, **svm_params: Any) -> FitResult:
    """Fit the cleaner, encoder and classifier on valid raw rows."""
    return _timed_fit(build_classifier_pipeline(roles, **svm_params), valid_df)


def fit_cleaned(
    cleaned_df: DataFrame, roles: ColumnRoles, **svm_params: Any
) -> FitResult:
    """Fit the encoder and classifier on rows that are already cleaned."""
    return _timed_fit(
        Pipeline(stages=[Encoder.for_roles(roles), KernelSVC(**svm_params)]), cleaned_df
    )


def compute_fit_digest(df: DataFrame, settings: object) -> str:
    """Return a deterministic hash of the data and settings that is independent of row order."""
    count_and_checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
    ).first()
    return hashlib.sha256(
        repr((tuple(count_and_checksum), df.columns, settings)).encode()
    ).hexdigest()[:16]


def predict(model: PipelineModel, valid_df: DataFrame) -> DataFrame:
    """Add ``margin`` and ``predicted`` to valid raw rows, leaving the input columns unchanged."""
    return model.transform(valid_df.withColumn("_raw", F.struct("*"))).select(
        "_raw.*", "margin", "predicted"
    )


def fit_and_predict(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    roles: ColumnRoles,
    **svm_params: Any,
) -> DataFrame:
    """Fit on the valid labelled rows and run `predict` on the valid unlabelled rows."""
    result = fit_raw(filter_valid_rows(labelled_df, roles), roles, **svm_params)
    return predict(result.model, unlabelled_df.filter(is_valid(roles, labelled=False)))
