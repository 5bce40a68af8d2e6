"""Pairwise comparison of the rows in a bucket, using bounded-size tasks and without materializing the pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize_with_count

BUCKET_BYTES = 64


def assign_tiles(df: DataFrame, member_column: str, block_rows: int) -> DataFrame:
    """Add ``tile`` and ``side`` columns so that each pair of rows in a ``bucket`` is compared exactly once.

    A bucket of up to ``block_rows`` rows forms a single tile. A larger bucket is hash-partitioned on
    ``member_column`` into blocks of about that size, and each pair of blocks forms a tile. Within a tile, callers
    should compare side 0 rows with each other, and side -1 rows with side 1 rows.
    """
    block_counts_df = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    oversized_df, n_oversized = materialize_with_count(
        block_counts_df.filter(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.col("block")
    other_block = F.col("partner")
    return (
        lookup_join(
            df,
            oversized_df,
            ["bucket"],
            [member_column],
            lookup_bytes=n_oversized * BUCKET_BYTES,
        )
        .withColumn("block", F.pmod(F.xxhash64(member_column), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            *df.columns,
            (
                F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("byte").alias("side"),
        )
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair of ``left`` and ``right`` indices (vectorized union-find).

    ``roots`` maps each index to the minimum index in its component and is updated in place.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
