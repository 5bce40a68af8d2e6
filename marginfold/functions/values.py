"""Column expressions for missing values, numeric transforms and ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INFINITY = float("inf")


def missing_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-or-NaN flag for each column. Empty strings and the string "NaN" do not count as missing."""
    float_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    cols = {name: F.col(name) for name in columns}
    return {
        name: x.isNull() | x.isNaN() if name in float_columns else x.isNull()
        for name, x in cols.items()
    }


def fill_number(col: Column, fill_value: float | None) -> Column:
    """Cast ``col`` to double and replace null and NaN with ``fill_value``."""
    replacement = F.lit(fill_value)
    return F.coalesce(F.nanvl(col.cast("double"), replacement), replacement)


def is_finite(col: Column) -> Column:
    """Check that ``col`` is neither infinite nor NaN. One comparison suffices: Spark orders NaN above infinity."""
    return F.abs(col) < INFINITY


def checked_log1p(col: Column, name: str) -> Column:
    """Compute ln(1 + col), raising on invalid input, which Spark's ``log1p`` would hide as null at -1 and below."""
    error = F.raise_error(f"{name} must be finite and above -1")
    return F.when((col > -1) & (col < INFINITY), F.log1p(col)).otherwise(error)


def ordinal_bin(
    col: Column, lower_bound: float, edges: Sequence[float], name: str
) -> Column:
    """Return the index of the right-closed bin containing ``col``, raising at or below ``lower_bound``."""
    bin_index = F.when(
        col <= lower_bound, F.raise_error(f"{name} must be above {lower_bound}")
    )
    for i, edge in enumerate(edges):
        bin_index = bin_index.when(col <= edge, i)
    return bin_index.when(col <= INFINITY, len(edges))


def threshold_bucket(col: Column, thresholds: Sequence[float]) -> Column:
    """Count the thresholds that are less than or equal to ``col``."""
    return sum((col >= threshold).cast("int") for threshold in thresholds)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def standardization_params(
    mean: Column, stddev: Column, min_value: Column, max_value: Column
) -> Column:
    """Return a struct with the ``centre`` and ``divisor`` that standardise a column, and a ``varies`` flag.

    A constant column gets a divisor of 1. It is detected by its range, because floating-point error can leave
    its computed standard deviation slightly above zero.
    """
    has_variance = (min_value < max_value) & (stddev > 0)
    return F.struct(
        F.when(has_variance, mean).otherwise(min_value).alias("centre"),
        F.when(has_variance, stddev).when(min_value.isNotNull(), 1.0).alias("divisor"),
        has_variance.alias("varies"),
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def seeded_row_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns and the seed into 32 uniformly distributed hex digits.

    Unlike ``rand()``, the result is stable across repartitioning, task retries and appends to the table.
    """
    key_cols = [F.col(key).cast("string") for key in keys]
    return F.md5(F.concat_ws(":", F.lit(f"split:{seed}"), *key_cols))
