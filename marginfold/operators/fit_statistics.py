"""Incremental computation of imputation values and scaling parameters from a mergeable summary.

A batch fit scans the data twice: once for the imputation values, then again for the means and standard deviations
of the imputed data. A stream cannot be rescanned, so it maintains a summary from which both can be derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginfold.functions.values import (
    standardization_params,
    fill_number,
    checked_log1p,
    ordinal_bin,
)
from marginfold.operators.order_statistics import (
    compute_medians,
    compute_modes,
    materialize_value_counts,
)
from marginfold.operators.reshape import melt, union_all
from marginfold.roles import Bins, ColumnRoles
from marginfold.runtime import create_small_dataframe

BUCKETS_PER_LOG_UNIT = 1024
SCALING_COLUMNS = ("centre", "divisor", "varies")

STATISTICS_SCHEMA = "column_name string, n_present bigint, fill_text string, fill_number double, centre double, divisor double"


def summarise_features(valid_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Summarise a batch or streaming DataFrame of valid rows in a single aggregation.

    The result has one row per distinct value of each categorical column (``text``) and binned column (``number``),
    and one row per amount column with the moments of its log-transformed values.
    """

    def build_value_struct(raw_col: Column, **field_values: Column) -> Column:
        field_types = {"text": "string", "number": "double", "log": "double"}
        fields = [
            field_values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ]
        return F.struct(raw_col.isNotNull().alias("present"), *fields)

    numeric_exprs = {name: fill_number(F.col(name), None) for name in roles.numbers}
    structs = {
        name: build_value_struct(F.col(name), text=F.col(name))
        for name in roles.categories
    }
    for bins in roles.bins:
        structs[bins.output] = build_value_struct(
            numeric_exprs[bins.source], number=numeric_exprs[bins.source]
        )
    for name in roles.amounts:
        structs[name] = build_value_struct(
            numeric_exprs[name], log=checked_log1p(fill_number(F.col(name), 0.0), name)
        )
    return (
        valid_df.select(melt(structs))
        .select("column_name", "value.*")
        .groupBy("column_name", "text", "number")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(present) AS n_present"),
            F.expr("avg(log) AS mean"),
            F.expr("stddev_pop(log) AS deviation"),
            F.expr("min(log) AS low"),
            F.expr("max(log) AS high"),
        )
    )


def merge_summaries(summaries: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Merge unioned summaries, grouping each binned column's values into narrow buckets within its bins.

    Bucketing keeps the result from growing with the number of distinct numeric values. Each bucket stores its
    minimum as ``number`` and its maximum as ``last_number``.
    """
    number = F.col("number")
    edges = [edge for bins in roles.bins for edge in bins.edges]
    log_bucket = F.signum(number) * F.rint(
        F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = summaries.withColumn(
        "range", F.struct(log_bucket, *(number <= edge for edge in edges))
    )
    if "last_number" not in summaries.columns:
        bucketed_df = bucketed_df.withColumn("last_number", number)
    group_cols = ["column_name", "text", "range"]
    # Standard deviations are pooled around the combined mean, computed by a window over each amount's few rows.
    window = Window.partitionBy("column_name", "text", "number")
    pooled_df = bucketed_df.withColumn(
        "joint",
        F.sum(F.col("n") * F.col("mean")).over(window) / F.sum("n").over(window),
    )
    return (
        pooled_df.groupBy(group_cols)
        .agg(
            F.expr("min(number) AS number"),
            F.expr("max(coalesce(last_number, number)) AS last_number"),
            F.expr("sum(n) AS n"),
            F.expr("sum(n_present) AS n_present"),
            F.expr("max(joint) AS mean"),
            F.expr(
                "sqrt(sum(n * (pow(deviation, 2) + pow(mean - joint, 2))) / sum(n)) AS deviation"
            ),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
        .drop("range")
    )


def compute_fit_statistics(summary_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute each feature's ``n_present``, fill value and, if numeric, ``centre``, ``divisor`` and ``varies``."""
    summary_df, low_cardinality = materialize_value_counts(summary_df)
    default_rows = [
        (name, 0, None, 0.0 if name in roles.amounts else None, None, None)
        for name in roles.features
    ]
    category_counts_df = summary_df.filter("text IS NOT NULL").selectExpr(
        "column_name", "text AS value", "n"
    )
    stats_dfs = [
        create_small_dataframe(
            summary_df.sparkSession, default_rows, STATISTICS_SCHEMA
        ),
        _add_scaling_columns(summary_df).select(
            "column_name", "n_present", *SCALING_COLUMNS
        ),
        compute_modes(category_counts_df, ["column_name"]).selectExpr(
            "column_name", "mode_value AS fill_text"
        ),
        *(
            _compute_binned_statistics(summary_df, bins, low_cardinality)
            for bins in roles.bins
        ),
    ]
    merge_exprs = [
        F.max(name).alias(name)
        for name in ("fill_text", "fill_number", *SCALING_COLUMNS)
    ]
    return (
        union_all(stats_dfs)
        .groupBy("column_name")
        .agg(F.sum("n_present").alias("n_present"), *merge_exprs)
    )


def _add_scaling_columns(moments_df: DataFrame) -> DataFrame:
    scaling = standardization_params(
        *(F.col(name) for name in ("mean", "deviation", "low", "high"))
    )
    return moments_df.withColumns({name: scaling[name] for name in SCALING_COLUMNS})


def _compute_binned_statistics(
    summary_df: DataFrame, bins: Bins, low_cardinality: bool
) -> DataFrame:
    """Compute a binned column's median and the scaling parameters of its bin indexes after median imputation."""
    counts_df = summary_df.filter(F.col("column_name") == bins.output).selectExpr(
        "column_name", "number AS value", "n"
    )
    median_df = compute_medians(
        counts_df.filter("value IS NOT NULL"), ["column_name"], low_cardinality
    )
    bin_index = ordinal_bin(
        F.coalesce("value", "median"), bins.floor, bins.edges, bins.source
    ).cast("double")
    mean_sql = "sum(n * bin) / sum(n)"
    moments_df = (
        counts_df.join(F.broadcast(median_df), "column_name")
        .withColumn("bin", bin_index)
        .groupBy("column_name")
        .agg(
            F.expr("max(median) AS fill_number"),
            F.expr(f"{mean_sql} AS mean"),
            F.expr(
                f"sqrt(greatest(sum(n * bin * bin) / sum(n) - pow({mean_sql}, 2), 0)) AS deviation"
            ),
            F.expr("min(bin) AS low"),
            F.expr("max(bin) AS high"),
        )
    )
    return _add_scaling_columns(moments_df).select(
        "column_name", "fill_number", *SCALING_COLUMNS
    )
