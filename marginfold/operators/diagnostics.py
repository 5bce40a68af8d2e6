"""Exact model and data diagnostics: ROC curves, drift between two tables, and feature permutation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.functions.values import fill_number
from marginfold.operators.cumulative import add_cumulative_sums
from marginfold.operators.reshape import (
    cast_to_strings,
    melt_mixed,
    union_with_source,
    union_all,
)
from marginfold.runtime import materialize, create_small_dataframe


def compute_roc_curves(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true and false positives at or above each ``threshold`` (a distinct ``margin``), per group.

    ``label`` must be 0 or 1. The output also includes the ``positives`` and ``negatives`` exactly at the
    threshold, and the group totals ``n_positive`` and ``n_negative``.
    """
    counts_df = scored_df.groupBy(*group_cols, F.col("margin").alias("threshold")).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return add_cumulative_sums(
        counts_df, group_cols, ["threshold"], ["positives", "negatives"]
    ).selectExpr(
        *counts_df.columns,
        "positives_total - positives_so_far + positives AS true_positives",
        "negatives_total - negatives_so_far + negatives AS false_positives",
        "positives_total AS n_positive",
        "negatives_total AS n_negative",
    )


def summarise_roc_curves(curves_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's AUC and most accurate threshold (highest on ties) from `compute_roc_curves` output."""
    n_correct = "true_positives + n_negative - false_positives"
    concordant_pairs = "sum(negatives * (true_positives - positives / 2))"
    return curves_df.groupBy(*group_cols).agg(
        F.expr("coalesce(max(n_positive), 0) AS n_positive"),
        F.expr("coalesce(max(n_negative), 0) AS n_negative"),
        F.expr(
            f"try_divide({concordant_pairs}, double(max(n_positive)) * max(n_negative)) AS roc_auc"
        ),
        F.expr(f"max(struct({n_correct}, threshold)).threshold AS best_threshold"),
        F.expr(f"max({n_correct}) / max(n_positive + n_negative) AS best_accuracy"),
    )


def compute_drift(
    tables: Mapping[str, DataFrame],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compare two named tables, returning each column's number of values and distribution ``distance``.

    Numeric columns use the Kolmogorov-Smirnov distance and categorical columns the total variation distance.
    The distance is null if either table has no values. Nulls and NaNs are ignored.
    """
    count_cols = left_col, right_col = [f"n_{name}" for name in tables]
    melt_expr = melt_mixed(
        cast_to_strings(categorical_cols),
        {name: fill_number(F.col(name), None) for name in numeric_cols},
    )
    frequencies_df = (
        union_with_source(
            "dataset", {name: df.select(melt_expr) for name, df in tables.items()}
        )
        .filter("text IS NOT NULL OR number IS NOT NULL")
        .groupBy("column_name", "text", "number")
        .agg(
            *(
                F.count_if(F.col("dataset") == name).alias(f"n_{name}")
                for name in tables
            )
        )
    )

    def abs_diff_sql(suffix: str) -> str:
        return f"abs(try_divide({left_col}{suffix}, {left_col}_total) - try_divide({right_col}{suffix}, {right_col}_total))"

    cumulative_df = add_cumulative_sums(
        frequencies_df, ["column_name"], ["number", "text"], count_cols
    )
    all_columns_df = create_small_dataframe(
        cumulative_df.sparkSession,
        zip([*numeric_cols, *categorical_cols]),
        "column_name string",
    )
    is_numeric = F.col("column_name").isin(*numeric_cols)
    distance = F.when(is_numeric, F.expr(f"max({abs_diff_sql('_so_far')})")).otherwise(
        F.expr(f"sum({abs_diff_sql('')}) / 2")
    )
    return (
        union_all([cumulative_df, all_columns_df])
        .groupBy("column_name")
        .agg(
            F.when(is_numeric, "number").otherwise("category").alias("kind"),
            *(
                F.zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in count_cols
            ),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )


def permute_each_column(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], seed: int
) -> DataFrame:
    """Return each row unchanged (``shuffled`` is null), plus one copy per column with that column permuted.

    Rows are ordered by a seeded hash of their unique ``keys``, and values are cyclically shifted by one row.
    The permutation is independent of partitioning, and a single join handles all columns.
    """
    hashed_df = df.withColumns(
        {"_draw": F.xxhash64(F.lit(seed), *keys), "_n": F.lit(1)}
    )
    ranked_df = materialize(
        add_cumulative_sums(hashed_df, [], ["_draw", *keys], ["_n"])
    )
    shifted_df = ranked_df.select(
        F.expr("_n_so_far % _n_total + 1 AS _n_so_far"),
        F.struct(*columns).alias("_donor"),
    )
    variants_df = ranked_df.join(shifted_df, "_n_so_far").withColumn(
        "shuffled", F.explode(F.lit([None, *columns]))
    )
    permuted = {
        name: F.when(F.col("shuffled") == name, F.col("_donor")[name]).otherwise(
            F.col(name)
        )
        for name in columns
    }
    return variants_df.withColumns(permuted).select(*df.columns, "shuffled")
