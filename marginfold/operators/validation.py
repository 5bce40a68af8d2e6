"""Validation of rows and values before cleaning and model fitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.errors import DataError
from marginfold.functions.values import evaluate_once, missing_flags
from marginfold.roles import ColumnRoles


def _build_validation_rules(
    roles: ColumnRoles, labelled: bool
) -> list[tuple[str, str, str]]:
    """Return the rules as (column, problem name, SQL failure condition) tuples. Null and NaN numbers pass."""
    rules = [
        (bins.source, "too_low", f"`{bins.source}` <= double('{bins.floor}')")
        for bins in roles.bins
    ]
    for amount in roles.amounts:
        rules.append((amount, "too_low", f"`{amount}` <= -1"))
        rules.append((amount, "infinite", f"`{amount}` = double('inf')"))
    if labelled:
        rules.append((roles.target, "no_label", f"`{roles.target}` IS NULL"))
    return rules


def is_valid(roles: ColumnRoles, labelled: bool) -> Column:
    """Return a non-null predicate that is true for rows that pass every validation rule."""
    predicates = [
        f"({condition}) IS NOT TRUE"
        for _, _, condition in _build_validation_rules(roles, labelled)
    ]
    return F.expr(" AND ".join(predicates) or "true")


def filter_valid_rows(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows that pass validation, adding a 0/1 ``label`` if the target column is present."""
    labelled = roles.target in rows.columns
    valid_df = rows.filter(is_valid(roles, labelled))
    return (
        valid_df.withColumn("label", F.col(roles.target).cast("int"))
        if labelled
        else valid_df
    )


def filter_invalid_rows(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows that `filter_valid_rows` rejects, with their ``problems`` as (column_name, problem) pairs."""
    labelled = roles.target in rows.columns
    problem_exprs = [
        f"if({condition}, named_struct('column_name', r'{column}', 'problem', '{problem}'), null)"
        for column, problem, condition in _build_validation_rules(roles, labelled)
    ]
    problems = F.expr(f"array_compact(array({', '.join(problem_exprs)}))")
    return rows.filter(~is_valid(roles, labelled)).withColumn("problems", problems)


def require_unique_keys(rows: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise `DataError` if any key is null or duplicated."""
    has_null = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    invalid_key = (
        rows.groupBy(*keys).count().filter(has_null | (F.col("count") > 1)).first()
    )
    if invalid_key is not None:
        raise DataError(f"{table} has a null or repeated key: {invalid_key.asDict()}")


def require_no_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails on a null or NaN in ``columns``. It does not trigger an extra scan."""
    has_missing = reduce(or_, missing_flags(rows, columns).values())
    assertion = F.assert_true(
        ~has_missing, f"A value is missing in one of {', '.join(columns)}"
    )
    return (
        rows.withColumn("_complete", evaluate_once(assertion.isNull()))
        .filter("_complete")
        .drop("_complete")
    )
