"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginfold.operators.reshape import union_all
from marginfold.runtime import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEYS = 1000
BLOCK_ROWS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    broadcast_bytes: int | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table that has one row per key.

    The lookup is broadcast if it fits the broadcast threshold; its size is estimated unless ``lookup_bytes`` is
    given. Otherwise both sides are shuffled. Hot keys are then salted with a hash of the ``spread_by`` columns to
    spread them across partitions, and only their lookup rows are replicated. If ``spread_by`` is a subset of
    ``keys``, the join keys are assumed to be unique and hot key detection is skipped.
    """
    keys = list(keys)
    if lookup_bytes is None:
        lookup_bytes = (
            lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
    if lookup_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    ):
        return rows.join(F.broadcast(lookup), keys, "left")
    if set(spread_by) <= set(keys):
        return rows.join(lookup, keys, "left")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys_df = rows.groupBy(keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
    hot_keys_df = materialize(
        top_keys_df.select(*keys, F.lit(n_partitions).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), keys, "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(rows, F.pmod(F.hash(*spread_by), "_salts"))
    replicated_lookup_df = add_salt(lookup, F.expr("explode(sequence(0, _salts - 1))"))
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner-join two tables whose join keys may be skewed on either or both sides.

    Each hot key's rows are hashed into blocks of about ``block_rows`` rows, and each pair of left and right
    blocks is joined separately. Other keys are joined as usual.
    """
    keys, sides = list(keys), {"_left": left, "_right": right}
    tagged_keys_df = union_all(
        df.select(*keys, F.lit(1).alias(side)) for side, df in sides.items()
    )
    block_counts_df = tagged_keys_df.groupBy(keys).agg(
        *(F.ceil(F.count(side) / block_rows).alias(f"{side}_blocks") for side in sides)
    )
    hot_keys_df = materialize(
        block_counts_df.filter("greatest(_left_blocks, _right_blocks) > 1")
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        return lookup_join(sides[side], hot_keys_df, keys, columns).select(
            *columns,
            F.pmod(F.xxhash64(*columns), F.expr(f"greatest({side}_blocks, 1)")).alias(
                side
            ),
            F.expr(
                f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}"
            ),
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def add_running_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value: Column,
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per group, up to and including the current ``order_col`` value.

    A plain window would sort an entire group in one task. Instead, each group is partitioned by ``block``, which
    must be non-decreasing in ``order_col``. Windows run within each block, and only the per-block maxima are
    propagated to later blocks. Group columns must not be null.
    """
    rows = rows.withColumns({"_block": block, output_col: value})
    block_keys = [*group_cols, "_block"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        rows.groupBy(*block_keys)
        .agg(F.max(output_col).alias(output_col))
        .select(*block_keys, F.max(output_col).over(preceding_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    block_running_max = F.max(output_col).over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    return (
        rows.withColumn(output_col, block_running_max)
        .join(preceding_max_df, block_keys, "left")
        .withColumn(output_col, F.greatest(output_col, "_carried"))
        .drop("_block", "_carried")
    )


def as_of_join(
    rows: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add a struct with the key's latest ``history_df`` record at or before each row's ``time_col``.

    Ties go to the record with the greatest values in its remaining columns, compared left to right. Both sides are
    unioned into one timeline and partitioned by ``block`` as in `add_running_max`, which avoids a range join.
    """
    value_cols = [name for name in history_df.columns if name not in (*keys, time_col)]
    deduplicated_df = history_df.groupBy(*keys, time_col).agg(
        F.max(F.struct(time_col, *value_cols)).alias(output_col)
    )
    timeline_df = union_all([rows.withColumn("_asks", F.lit(True)), deduplicated_df])
    filled_df = add_running_max(
        timeline_df, keys, time_col, F.col(output_col), block, output_col
    )
    return filled_df.filter("_asks").select(*rows.columns, output_col)
