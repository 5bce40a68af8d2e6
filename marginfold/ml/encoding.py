"""Encode cleaned columns as feature vectors: z-scores followed by one-hot indicators for known category values.

MLlib's built-in stages would produce a different model: its scaler uses the sample standard deviation, and its
one-hot encoder either drops a category or adds one for unseen values.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.errors import DataError, InsufficientDataError
from marginfold.functions.values import standardization_params
from marginfold.ml.stage import ParamsStage, param
from marginfold.operators.reshape import cast_to_strings, melt_mixed
from marginfold.roles import ColumnRoles
from marginfold.runtime import create_small_dataframe

MAX_INDICATORS = 100_000
MAX_UNROLLED_INDICATORS = 64

LAYOUT_SCHEMA = "feature_no int, column_name string, category string, centre double, divisor double, n_rows bigint"


class Encoder(ParamsStage, Estimator):
    """Computes numeric means, population standard deviations and distinct category values in a single scan."""

    numbers = param("numbers", "columns that become z-scores")
    categories = param("categories", "columns that become indicators")
    max_indicators = param(
        "max_indicators", "fitting fails if the vector would need more indicators"
    )
    defaults = {"numbers": (), "categories": (), "max_indicators": MAX_INDICATORS}

    @classmethod
    def for_roles(cls, roles: ColumnRoles) -> Encoder:
        return cls(numbers=roles.numeric_features, categories=roles.categories)

    def _fit(self, dataset: DataFrame) -> EncoderModel:
        numeric_cols = list(self["numbers"])
        categorical_cols = list(self["categories"])
        melted_df = dataset.select(
            melt_mixed(
                cast_to_strings(categorical_cols),
                {name: F.col(name).cast("double") for name in numeric_cols},
            )
        )
        scaling = standardization_params(
            *(agg_func("number") for agg_func in (F.avg, F.stddev_pop, F.min, F.max))
        )
        summary_df = melted_df.groupBy("column_name", "text").agg(
            F.count("*").alias("n"), scaling.alias("scaling")
        )
        summary_rows = summary_df.limit(
            len(numeric_cols) + len(categorical_cols) + self["max_indicators"] + 1
        ).collect()
        if not summary_rows:
            raise InsufficientDataError("There are no rows to fit the encoding on.")
        scaling_by_col = {row.column_name: row.scaling for row in summary_rows}
        category_rows = [row for row in summary_rows if row.text is not None]
        if len(category_rows) > self["max_indicators"]:
            raise DataError(
                f"There are more than {self['max_indicators']:,} category values to give a place each."
            )
        category_rows.sort(
            key=lambda row: (categorical_cols.index(row.column_name), row.text)
        )
        return EncoderModel(
            numbers=numeric_cols,
            centres=[scaling_by_col[name].centre for name in numeric_cols],
            divisors=[scaling_by_col[name].divisor for name in numeric_cols],
            indicators=[(row.column_name, row.text) for row in category_rows],
            n_rows=sum(
                row.n
                for row in summary_rows
                if row.column_name == summary_rows[0].column_name
            ),
            varying=[scaling_by_col[name].varies for name in numeric_cols],
            indicator_rows=[row.n for row in category_rows],
        )


class EncoderModel(ParamsStage, Model):
    """Adds a ``features`` column as an array of doubles. Unseen category values are encoded as all zeros."""

    numbers = param("numbers", "columns that become z-scores")
    centres = param("centres", "what is subtracted from each number")
    divisors = param("divisors", "what each number is then divided by")
    indicators = param(
        "indicators", "(column, value as text) for each indicator, in vector order"
    )
    n_rows = param("n_rows", "the number of fitted rows")
    varying = param("varying", "whether each number took more than one value in them")
    indicator_rows = param("indicator_rows", "how many of them have each indicator")

    def z_scores(self, columns: Mapping[str, Column] | DataFrame) -> dict[str, Column]:
        """Return the standardized numeric columns, keyed by name."""
        scaling_params = zip(
            self["numbers"], self["centres"], self["divisors"], strict=True
        )
        return {
            name: (columns[name] - centre) / divisor
            for name, centre, divisor in scaling_params
        }

    def one_hot(self, columns: Mapping[str, Column] | DataFrame) -> Column:
        """Return all one-hot indicators as a single array of 0s and 1s."""
        if len(self["indicators"]) <= MAX_UNROLLED_INDICATORS:
            return F.array(*self._each_indicator(columns, "int")).cast("array<int>")
        one_hot_arrays = [
            _one_hot_flags(columns[name].cast("string"), [value for _, value in group])
            for name, group in groupby(
                self["indicators"], key=lambda indicator: indicator[0]
            )
        ]
        return F.concat(*one_hot_arrays).cast("array<int>")

    def vector(self, columns: Mapping[str, Column] | DataFrame) -> Column:
        """Build the feature vector.

        Short vectors are unrolled for Spark codegen; long ones use higher-order functions to keep the plan small.
        """
        scaled_cols = list(self.z_scores(columns).values())
        if len(self["indicators"]) <= MAX_UNROLLED_INDICATORS:
            return F.array(*scaled_cols, *self._each_indicator(columns, "double"))
        return F.concat(
            F.array(*scaled_cols), self.one_hot(columns).cast("array<double>")
        )

    def _each_indicator(
        self, columns: Mapping[str, Column] | DataFrame, dtype: str
    ) -> list[Column]:
        string_cols = {
            name: columns[name].cast("string") for name in dict(self["indicators"])
        }
        return [
            string_cols[name].eqNullSafe(value).cast(dtype)
            for name, value in self["indicators"]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", self.vector(dataset))

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return the source column, category and scaling parameters for each feature index."""
        scaling_params = zip(self["numbers"], self["centres"], self["divisors"])
        rows = [
            (name, None, centre, divisor, self["n_rows"])
            for name, centre, divisor in scaling_params
        ]
        rows += [
            (*indicator, None, None, n)
            for indicator, n in zip(self["indicators"], self["indicator_rows"])
        ]
        return create_small_dataframe(
            spark, [(index, *row) for index, row in enumerate(rows)], LAYOUT_SCHEMA
        )

    def fitted_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance of each feature over the training rows."""
        frequencies = np.array(self["indicator_rows"]) / self["n_rows"]
        return np.append(np.zeros(len(self["numbers"])), frequencies), np.append(
            self["varying"], frequencies * (1 - frequencies)
        )

    def moved_from(
        self, source_encoder: EncoderModel, vectors: np.ndarray
    ) -> np.ndarray:
        """Re-encode vectors from ``source_encoder`` into this model's feature space.

        Both models must encode the same columns, and this one must include all of the source's category values.
        """
        n_numeric = len(self["numbers"])
        indicator_indices = {
            tuple(indicator): index
            for index, indicator in enumerate(self["indicators"], n_numeric)
        }
        reencoded = np.zeros((len(vectors), n_numeric + len(indicator_indices)))
        unscaled = (
            vectors[:, :n_numeric] * source_encoder["divisors"]
            + source_encoder["centres"]
        )
        reencoded[:, :n_numeric] = (unscaled - self["centres"]) / self["divisors"]
        reencoded[
            :,
            [
                indicator_indices[tuple(indicator)]
                for indicator in source_encoder["indicators"]
            ],
        ] = vectors[:, n_numeric:]
        return reencoded


def _one_hot_flags(column: Column, values: list[str]) -> Column:
    return F.transform(F.lit(values), lambda value: column.eqNullSafe(value))
