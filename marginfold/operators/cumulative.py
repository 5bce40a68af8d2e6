"""Cumulative sums that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize


def add_cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column ``x``, add the inclusive cumulative sum ``x_so_far`` and the group total ``x_total``.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned evenly, windows
    run within each partition, and the totals of preceding partitions are added as offsets. ``order_cols`` must be
    unique within a group, and group columns must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    # Without group columns this window has one row per partition, so a constant key is safe.
    group_window = Window.partitionBy(*group_cols or [F.lit(0)])
    totals_df = partitioned_df.groupBy(partition_keys).agg(
        *(F.sum(x).alias(x) for x in value_cols)
    )
    offsets_df = totals_df.select(
        *partition_keys,
        *(
            (F.sum(x).over(group_window.orderBy("_slice")) - F.col(x)).alias(
                f"{x}_so_far"
            )
            for x in value_cols
        ),
        *(F.sum(x).over(group_window).alias(f"{x}_total") for x in value_cols),
    )
    partition_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{x}_so_far": F.col(f"{x}_so_far") + F.sum(x).over(partition_window)
        for x in value_cols
    }
    return (
        lookup_join(partitioned_df, materialize(offsets_df), partition_keys, order_cols)
        .withColumns(sums)
        .drop("_slice")
    )
