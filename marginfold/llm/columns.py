"""Column helpers that let operators work on any DataFrame, regardless of its other column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.runtime import materialize


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Without this, an expression inside the lambda of a higher-order function is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stash_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Rename the columns of ``df`` by position to avoid collisions and add ``temp_columns``. See `restore_columns`."""
    positional_names = [f"_{i}" for i in range(len(df.columns))]
    return df.select("*", *temp_columns.values()).toDF(*positional_names, *temp_columns)


def restore_columns(
    df: DataFrame, original_df: DataFrame, outputs: dict[str, Column] | None = None
) -> DataFrame:
    """Undo `stash_columns` and add ``outputs``, each of which replaces any existing column with the same name."""
    new_cols = {
        name.lower(): column.alias(name) for name, column in (outputs or {}).items()
    }
    cols = [
        new_cols.pop(name.lower(), F.col(f"_{i}").alias(name))
        for i, name in enumerate(original_df.columns)
    ]
    return df.select(*cols, *new_cols.values())


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        named(id_column).isNull().alias("anonymous"),
        named(id_column).alias("id"),
        F.xxhash64(named(text_column)).alias("content"),
    )


def drop_duplicate_rows(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Deduplicate rows on the id and content columns.

    The initial duplicate check reads only the id column, so full rows are not shuffled when ids are unique.
    """
    if (
        df.groupBy(named(id_column).alias("id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    dedup_key = F.struct(*map(named, (id_column, *content_columns)))
    return restore_columns(
        materialize(
            stash_columns(df, identity=dedup_key)
            .dropDuplicates(["identity"])
            .drop("identity")
        ),
        df,
    )
