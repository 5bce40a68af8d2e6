"""Classifiers stored as two plain tables that any system can write or use for scoring.

The *models* table has one row per model: ``model_id``, ``c``, ``gamma``, ``intercept``, a ``<column>_fill`` for each
categorical or binned numeric column, the ``means`` and ``scales`` of the numeric features, and ``indicators``
formatted as ``column=value``. The *vectors* table has ``vector_id``, ``model_id``, ``weight`` and ``coords``.

Both tables can be large: models are processed in batches and vectors in shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marginfold.errors import DataError
from marginfold.ml.cleaning import Cleaner, CleanerModel
from marginfold.ml.encoding import EncoderModel
from marginfold.ml.kernel import (
    NEIGHBOURS_TYPE,
    top_k_similar_vectors,
    kernel_sum,
    to_matrix,
)
from marginfold.operators.reshape import union_all
from marginfold.roles import ColumnRoles
from marginfold.runtime import collect_at_most, materialize, create_small_dataframe

MODELS_PER_SCAN = 16
MAX_SHARD_VALUES = 1_000_000


class StoredModel(NamedTuple):
    model_id: int
    gamma: float
    intercept: float
    cleaner: CleanerModel
    encoder: EncoderModel

    @property
    def width(self) -> int:
        return len(self.encoder["numbers"]) + len(self.encoder["indicators"])


class _SupportVectors(NamedTuple):
    ids: np.ndarray
    coords: np.ndarray
    weights: np.ndarray


class StoredModelBatch:
    """A batch of validated models that score valid raw rows in a single scan, each with its own preprocessing.

    The total size of the vectors is computed first. Up to ``shard_numbers`` coordinates are broadcast at once; larger
    sets are processed shard by shard, with intermediate results materialised to shared storage between shards.
    """

    def __init__(
        self,
        models: DataFrame,
        vectors: DataFrame,
        roles: ColumnRoles,
        shard_numbers: int = MAX_SHARD_VALUES,
    ):
        rows = collect_at_most(
            models, MODELS_PER_SCAN, "models for one scan; use margins_of_all"
        )
        self.models = {row.model_id: _parse_model_row(row, roles) for row in rows}
        self._vectors = vectors.filter(F.col("model_id").isin(list(self.models)))
        self._n_shards = math.ceil(self._check_vectors() / shard_numbers)

    @classmethod
    def newest(
        cls, models: DataFrame, vectors: DataFrame, roles: ColumnRoles
    ) -> StoredModelBatch:
        """Return a batch containing only the model with the highest ``model_id``."""
        batch = cls(models.orderBy(F.desc("model_id")).limit(1), vectors, roles)
        if not batch.models:
            raise DataError("There is no stored model.")
        return batch

    def margins(self, valid_df: DataFrame) -> DataFrame:
        """Return one row per input row and model, with ``model_id`` and ``margin`` columns added."""

        def add_kernel_sum(
            acc: Column, features: Column, model: StoredModel, shard: _SupportVectors
        ) -> Column:
            return acc + kernel_sum(features, shard.coords, shard.weights, model.gamma)

        return self._fold(
            valid_df,
            "margin",
            "double",
            lambda model: F.lit(model.intercept),
            add_kernel_sum,
        )

    def neighbours(self, valid_df: DataFrame, k: int) -> DataFrame:
        """Return one row per input row and model, with ``model_id`` and the ``k`` nearest vectors as ``neighbours``."""

        def merge_top_k(
            acc: Column, features: Column, model: StoredModel, shard: _SupportVectors
        ) -> Column:
            shard_top_k = top_k_similar_vectors(features, *shard, model.gamma, k)
            return F.slice(F.sort_array(F.concat(acc, shard_top_k)), 1, k)

        return self._fold(
            valid_df,
            "neighbours",
            NEIGHBOURS_TYPE,
            lambda model: F.array(),
            merge_top_k,
        )

    def _check_vectors(self) -> int:
        """Validate that ``coords`` have no nulls and match their model's width. Return the total coordinate count."""
        length = F.expr(
            "if(coords IS NULL OR exists(coords, x -> x IS NULL), -1, size(coords))"
        )
        length_stats_df = self._vectors.groupBy("model_id").agg(
            F.min(length), F.max(length), F.count("*")
        )
        n_values = 0
        for model_id, min_length, max_length, n_vectors in length_stats_df.collect():
            if not min_length == max_length == self.models[model_id].width:
                raise DataError(
                    f"Model {model_id} has coords with nulls or of the wrong length."
                )
            n_values += max_length * n_vectors
        return n_values

    def _fold(
        self,
        valid_df: DataFrame,
        output_col: str,
        output_type: str,
        start: Callable[[StoredModel], Column],
        step: Callable[[Column, Column, StoredModel, _SupportVectors], Column],
    ) -> DataFrame:
        """Accumulate one result column per model across all shards, then unpivot those columns into rows."""
        acc_cols = {model_id: f"_result_{i}" for i, model_id in enumerate(self.models)}
        df = valid_df.withColumns(
            {
                acc_cols[key]: start(model).cast(output_type)
                for key, model in self.models.items()
            }
        )
        for shard_index in range(self._n_shards):
            if shard_index:
                df = materialize(df)
            updates = {}
            for model, vectors in self._shard(shard_index):
                acc_col, features = acc_cols[model.model_id], model.encoder.vector(
                    model.cleaner.features(valid_df)
                )
                updates[acc_col] = step(F.col(acc_col), features, model, vectors)
            df = df.withColumns(updates)
        results = [
            F.struct(F.lit(key).cast("bigint"), F.col(acc_col).alias(output_col))
            for key, acc_col in acc_cols.items()
        ]
        results_array = F.array(*results).cast(
            f"array<struct<model_id: bigint, {output_col}: {output_type}>>"
        )
        return df.select(*valid_df.columns, F.inline(results_array))

    def _shard(self, shard_index: int) -> Iterator[tuple[StoredModel, _SupportVectors]]:
        shard_df = self._vectors.filter(
            f"pmod(xxhash64(vector_id), {self._n_shards}) = {shard_index}"
        )
        table = shard_df.toArrow().sort_by("vector_id")
        for model_id in pc.unique(table["model_id"]).to_pylist():
            model_vectors = table.filter(pc.field("model_id") == model_id)
            coords = to_matrix(model_vectors["coords"].combine_chunks())
            yield self.models[model_id], _SupportVectors(
                model_vectors["vector_id"].to_numpy(),
                coords,
                model_vectors["weight"].to_numpy(),
            )


def margins_of_all(
    valid_df: DataFrame, models: DataFrame, vectors: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Compute `StoredModelBatch.margins` for any number of models.

    The results of each full batch are materialised so that its vectors can be freed.
    """
    batch_dfs, remaining_df = [], models
    while True:
        batch = StoredModelBatch(
            remaining_df.orderBy("model_id").limit(MODELS_PER_SCAN), vectors, roles
        )
        if len(batch.models) < MODELS_PER_SCAN:
            return union_all([*batch_dfs, batch.margins(valid_df)])
        batch_dfs.append(materialize(batch.margins(valid_df)))
        remaining_df = models.filter(F.col("model_id") > max(batch.models))


def _parse_model_row(row: Row, roles: ColumnRoles) -> StoredModel:
    numeric_cols = roles.numeric_features
    if any(
        values is None or None in values
        for values in (row.means, row.scales, row.indicators)
    ):
        raise DataError(f"Model {row.model_id} has nulls in its lists.")
    if not len(row.means) == len(row.scales) == len(numeric_cols):
        raise DataError(
            f"Model {row.model_id} must have {len(numeric_cols)} means and scales."
        )
    if 0 in row.scales:
        raise DataError(f"Model {row.model_id} has a scale of 0.")
    pairs = [text.split("=", 1) for text in row.indicators]
    no_match_indicator = (roles.features[0], None)
    indicators = [
        pair if len(pair) == 2 and pair[0] in roles.features else no_match_indicator
        for pair in pairs
    ]
    fills = {
        name: row[f"{name}_fill"] for name in roles.inputs if name not in roles.amounts
    }
    cleaner = CleanerModel(fills=fills, **Cleaner.for_roles(roles).settings())
    encoder = EncoderModel(
        numbers=numeric_cols,
        centres=row.means,
        divisors=row.scales,
        indicators=indicators,
    )
    return StoredModel(row.model_id, row.gamma, row.intercept, cleaner, encoder)


def export_model_tables(
    pipeline_model: PipelineModel, raw_df: DataFrame, roles: ColumnRoles, model_id: int
) -> tuple[DataFrame, DataFrame]:
    """Export a fitted pipeline from `build_classifier_pipeline` as the models and vectors tables.

    Categorical fill values take their types from the schema of ``raw_df``.
    """
    spark, (cleaner, encoder, svm) = raw_df.sparkSession, pipeline_model.stages
    fill_types = {name: raw_df.schema[name].dataType for name in roles.categories}
    fill_types |= {bins.source: "double" for bins in roles.bins}
    model_df = create_small_dataframe(
        spark, [(model_id,)], "model_id bigint"
    ).withColumns(
        {
            **{name: F.lit(svm[name]) for name in ("c", "gamma", "intercept")},
            **{
                f"{name}_fill": F.lit(cleaner["fills"][name]).cast(dtype)
                for name, dtype in fill_types.items()
            },
            "means": F.lit(encoder["centres"]).cast("array<double>"),
            "scales": F.lit(encoder["divisors"]).cast("array<double>"),
            "indicators": F.lit(
                [f"{name}={value}" for name, value in encoder["indicators"]]
            ).cast("array<string>"),
        }
    )
    vector_rows = [
        (vector_id, model_id, *vector)
        for vector_id, vector in enumerate(zip(svm["weights"], svm["vectors"]), 1)
    ]
    return model_df, create_small_dataframe(
        spark,
        vector_rows,
        "vector_id bigint, model_id bigint, weight double, coords array<double>",
    )
