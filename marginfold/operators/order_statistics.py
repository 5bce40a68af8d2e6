"""Exact modes and medians for columns of any cardinality.

Both operate on value counts: a DataFrame with the group columns, ``value`` and its frequency ``n``. Counting first
lets partial aggregation reduce a frequent value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginfold.runtime import materialize

FEW_VALUES = 50_000


def materialize_value_counts(counts_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize value counts for reuse. Return the DataFrame and whether it has at most ``FEW_VALUES`` rows.

    Small results are kept in one in-memory partition to avoid further shuffles. Larger ones go to shared storage.
    """
    arrow_table = counts_df.limit(FEW_VALUES + 1).toArrow()
    if len(arrow_table) > FEW_VALUES:
        return materialize(counts_df), False
    return counts_df.sparkSession.createDataFrame(arrow_table).coalesce(1), True


def count_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per group, excluding rows with a null value or group column."""
    not_null_filter = " AND ".join(
        f"`{name}` IS NOT NULL" for name in (*group_cols, "value")
    )
    return (
        df.filter(not_null_filter)
        .groupBy(*group_cols, "value")
        .agg(F.expr("count(*) AS n"))
    )


def compute_modes(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``mode_value`` (smallest on ties), its frequency ``n_rows``, and ``n_distinct``."""
    return counts_df.groupBy(*group_cols).agg(
        F.expr("min(struct(-n, value)).value AS mode_value"),
        F.expr("max(n) AS n_rows"),
        F.expr("count(value) AS n_distinct"),
    )


def compute_medians(
    counts_df: DataFrame, group_cols: Sequence[str], low_cardinality: bool = False
) -> DataFrame:
    """Compute each group's ``n_values`` and ``median``, averaging the two middle values for even counts.

    Spark's exact percentile holds all distinct values of a group in one buffer. Unless ``low_cardinality`` is set,
    values far from the median are clamped first to keep that buffer small.
    """
    if not low_cardinality:
        counts_df = _clamp_tails(counts_df, group_cols)
    return counts_df.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n_values"), F.expr("percentile(value, 0.5, n) AS median")
    )


def _clamp_tails(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Clamp each group's values to a narrow range around the median, leaving the median unchanged.

    The distinct values are range-partitioned evenly. Partition totals identify the one or two partitions that
    contain the middle ranks, so each group retains at most two partitions' worth of distinct values. Only groups
    that span a partition boundary are clamped, so the broadcast table has fewer rows than there are partitions.
    """
    partition_stats_df = (
        counts_df.repartitionByRange(*group_cols, "value")
        .withColumn("slice", F.spark_partition_id())
        .groupBy(*group_cols, "slice")
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(n) AS n"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    rank_exprs = {
        "reached": F.sum("n").over(group_window.orderBy("low")),
        "total": F.sum("n").over(group_window),
    }
    median_bounds_df = (
        partition_stats_df.withColumns(rank_exprs)
        .filter("n < total AND 2 * reached >= total AND 2 * (reached - n) <= total")
        .groupBy(*group_cols)
        .agg(F.expr("min(low) AS low"), F.expr("max(high) AS high"))
    )
    clamped = F.expr("greatest(low, least(high, value))")
    return counts_df.join(
        F.broadcast(median_bounds_df), list(group_cols), "left"
    ).withColumn("value", clamped)
