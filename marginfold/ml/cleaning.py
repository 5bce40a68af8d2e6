"""Learn imputation values and use them to turn raw columns into features with no missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marginfold.errors import InsufficientDataError
from marginfold.functions.values import fill_number, checked_log1p, ordinal_bin
from marginfold.ml.stage import ParamsStage, param
from marginfold.operators.order_statistics import (
    compute_medians,
    compute_modes,
    materialize_value_counts,
)
from marginfold.operators.reshape import cast_to_strings, melt_mixed, union_all
from marginfold.roles import Bins, ColumnRoles
from marginfold.runtime import create_small_dataframe


class _CleanerParams(ParamsStage):
    amounts = param("amounts", "columns that are filled with 0 and become ln(1 + x)")
    categories = param("categories", "columns that are filled with their mode")
    bins = param(
        "bins", "the Bins of numbers that are filled with their median and then binned"
    )
    defaults = {"amounts": (), "categories": (), "bins": ()}

    def _bins(self) -> list[Bins]:
        return [Bins(*fields) for fields in self["bins"]]


class Cleaner(_CleanerParams, Estimator):
    """Computes exact modes and medians for imputation. Mode ties resolve to the lexicographically smallest value."""

    @classmethod
    def for_roles(cls, roles: ColumnRoles) -> Cleaner:
        return cls(amounts=roles.amounts, categories=roles.categories, bins=roles.bins)

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        return self._fit_each(dataset, F.lit(-1), 1)[0]

    def fit_without_each_fold(
        self, dataset: DataFrame, n_folds: int
    ) -> list[CleanerModel]:
        """Return one model per ``fold``, in order, each fitted on all other folds. Scans the data only once."""
        return self._fit_each(dataset, F.col("fold"), n_folds)

    def _fit_each(
        self, df: DataFrame, fold: Column, n_folds: int
    ) -> list[CleanerModel]:
        categorical_cols = self["categories"]
        numeric_cols = [bins.source for bins in self._bins()]
        fills_by_fold = [{} for _ in range(n_folds)]
        for row in (
            _compute_modes_and_medians(
                df, categorical_cols, numeric_cols, fold, n_folds
            )
            if categorical_cols or numeric_cols
            else []
        ):
            fills_by_fold[row.without][row.column_name] = (
                row.mode_value if row.column_name in categorical_cols else row.median
            )
        if empty_cols := [
            name
            for name in (*categorical_cols, *numeric_cols)
            if any(name not in fills for fills in fills_by_fold)
        ]:
            raise InsufficientDataError(
                f"There are no values to learn a fill from in: {', '.join(empty_cols)}."
            )
        return [CleanerModel(fills=fills, **self.settings()) for fills in fills_by_fold]


def _compute_modes_and_medians(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    fold: Column,
    n_folds: int,
) -> list[Row]:
    """Compute categorical modes and numeric medians per held-out fold (``without``) from shared value counts."""
    melted = melt_mixed(
        cast_to_strings(categorical_cols),
        {name: fill_number(F.col(name), None) for name in numeric_cols},
    )
    train_counts = F.array(
        *(F.count_if(F.col("fold") != held_out) for held_out in range(n_folds))
    ).alias("outside")
    aggregated_df = (
        df.select(fold.alias("fold"), melted)
        .groupBy("column_name", "text", "number")
        .agg(train_counts)
    )
    counts_df, is_low_cardinality = materialize_value_counts(aggregated_df)

    def explode_counts(value_col: str) -> DataFrame:
        exploded_df = counts_df.selectExpr(
            "column_name",
            f"{value_col} AS value",
            "posexplode(outside) AS (without, n)",
        )
        return exploded_df.filter("value IS NOT NULL AND n > 0")

    group_cols = ["without", "column_name"]
    return union_all(
        [
            compute_modes(explode_counts("text"), group_cols),
            compute_medians(explode_counts("number"), group_cols, is_low_cardinality),
        ]
    ).collect()


class CleanerModel(_CleanerParams, Model):
    """Imputes, log-transforms and bins columns in a single projection. Fails on values that validation would reject."""

    fills = param(
        "fills", "the fill value per column: text for a category, else a number"
    )

    def filled(self, dataset: DataFrame) -> dict[str, Column]:
        """Return the raw columns with missing values imputed, in their original units."""
        dtypes = dict(dataset.dtypes)
        fills = self["fills"]
        columns = {name: fill_number(F.col(name), 0.0) for name in self["amounts"]}
        for bins in self._bins():
            columns[bins.source] = fill_number(F.col(bins.source), fills[bins.source])
        for name in self["categories"]:
            columns[name] = F.coalesce(name, F.lit(fills[name]).cast(dtypes[name]))
        return columns

    def features(self, dataset: DataFrame) -> dict[str, Column]:
        """Return the cleaned feature columns."""
        columns = self.filled(dataset)
        for name in self["amounts"]:
            columns[name] = checked_log1p(columns[name], name)
        for bins in self._bins():
            columns[bins.output] = ordinal_bin(
                columns.pop(bins.source), bins.floor, bins.edges, bins.source
            )
        return columns

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.features(dataset)
        cols_to_drop = [
            bins.source for bins in self._bins() if bins.source not in features
        ]
        return dataset.withColumns(features).drop(*cols_to_drop)

    def fill_table(self, spark: SparkSession) -> DataFrame:
        """Return the learned fill values, one row per column."""
        rows = [
            (
                (name, fill_value, None)
                if name in self["categories"]
                else (name, None, fill_value)
            )
            for name, fill_value in sorted(self["fills"].items())
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, fill_text string, fill_number double"
        )
