"""Deduplication and aggregation of versioned records by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns, treating null as oldest.

    The ``sum_columns`` are summed over all versions instead. This uses an aggregation rather than a window,
    so each task shuffles one row per key even when keys are skewed.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *sum_columns)]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *(F.sum(name).alias(name) for name in sum_columns)
    )
    return aggregated_df.select(
        *(f"latest.{name}" if name in value_columns else name for name in df.columns)
    )


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
