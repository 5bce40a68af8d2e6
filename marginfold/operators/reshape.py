"""Helpers for unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``source_col`` column with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def melt(
    exprs: Mapping[str, Column], name: str = "column_name", value: str = "value"
) -> Column:
    """Return a generator for ``select`` that unpivots the named expressions to one row each in a single scan."""
    stack_args = [
        arg for key, expression in exprs.items() for arg in (F.lit(key), expression)
    ]
    return F.stack(F.lit(len(exprs)), *stack_args).alias(name, value)


def melt_mixed(
    string_exprs: Mapping[str, Column], numeric_exprs: Mapping[str, Column]
) -> Column:
    """Like `melt`, for string and numeric columns. Each row has ``column_name`` and either ``text`` or ``number``."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    stack_rows = [
        (F.lit(name), text, null_double) for name, text in string_exprs.items()
    ]
    stack_rows += [
        (F.lit(name), null_string, number) for name, number in numeric_exprs.items()
    ]
    return F.stack(F.lit(len(stack_rows)), *chain.from_iterable(stack_rows)).alias(
        "column_name", "text", "number"
    )


def cast_to_strings(columns: Iterable[str]) -> dict[str, Column]:
    """Return a string cast of each column, keyed by name. Booleans become ``true`` and ``false``."""
    return {name: F.col(name).cast("string") for name in columns}
