"""Approximate column profiling. Tasks exchange fixed-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.functions.values import is_finite
from marginfold.operators.reshape import union_with_source

QUANTILE_ACCURACY = 5_000
MAX_TRACKED_VALUES = 10_000
HLL_INDEX_BITS = 14


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per ``column_name``, even for empty input."""
    wide_df = df.agg(
        *(F.struct(*exprs).alias(name) for name, exprs in aggregates.items())
    )
    return wide_df.unpivot([], list(aggregates), "column_name", "summary").select(
        "column_name", "summary.*"
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return a quantile ``estimate`` and the finite value count ``n_values`` per ``column_name`` and ``pct``.

    Each estimate is one of the column's finite values, with a rank error of at most ``n_values / accuracy``.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])

    def build_aggregates(column: Column) -> list[Column]:
        finite = F.when(is_finite(column), column.cast("double"))
        return [
            F.count(finite).alias("n_values"),
            F.percentile_approx(finite, probabilities, accuracy).alias("found"),
        ]

    summaries_df = _aggregate_per_column(
        df, {name: build_aggregates(F.col(name)) for name in columns}
    )
    exploded_df = summaries_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded_df.selectExpr(
        "column_name", "pct", "n_values", "found[place] AS estimate"
    )


def estimate_modes(
    df: DataFrame, columns: Sequence[str], max_tracked: int = MAX_TRACKED_VALUES
) -> DataFrame:
    """Return ``n_values``, an approximate ``mode_value`` and its count ``n_estimate`` for each string column.

    The count error is at most ``3 * n_values / max_tracked``. If no value is frequent enough to exceed that bound,
    any value is an equally valid estimate, so the smallest is returned with a count of 1.
    """

    def build_aggregates(name: str) -> list[Column]:
        top_k_sql = f"approx_top_k(`{name}`, 1, {max_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
        return [
            F.count(name).alias("n_values"),
            F.min(name).alias("smallest"),
            F.expr(f"get({top_k_sql}, 0) AS top"),
        ]

    return _aggregate_per_column(
        df, {name: build_aggregates(name) for name in columns}
    ).selectExpr(
        "column_name",
        "n_values",
        "coalesce(top.item, smallest) AS mode_value",
        "coalesce(top.count, least(n_values, 1)) AS n_estimate",
    )


def estimate_distinct_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[str], combined_name: str
) -> DataFrame:
    """Return exact ``n_values`` and approximate ``n_distinct`` (about 1% error) per ``dataset`` and ``column_name``.

    The tables' HyperLogLog sketches are merged into an additional dataset named ``combined_name``, without another
    scan. Values are hashed first because the sketch would ignore empty strings.
    """

    def build_aggregates(name: str) -> list[Column]:
        sketch_sql = f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), null), {HLL_INDEX_BITS}) AS sketch"
        return [F.count(name).alias("n_values"), F.expr(sketch_sql)]

    aggregates = {name: build_aggregates(name) for name in columns}
    return (
        union_with_source(
            "dataset",
            {
                name: _aggregate_per_column(df, aggregates)
                for name, df in tables.items()
            },
        )
        .withColumn("dataset", F.explode(F.array("dataset", F.lit(combined_name))))
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("sum(n_values) AS n_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
    )
