"""Exact imputation and scaling statistics over all rows of a stream, at a per-batch cost proportional to batch size."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginfold.errors import InsufficientDataError
from marginfold.ml.cleaning import Cleaner, CleanerModel
from marginfold.ml.encoding import MAX_INDICATORS, EncoderModel
from marginfold.operators.fit_statistics import (
    merge_summaries,
    compute_fit_statistics,
    summarise_features,
)
from marginfold.operators.order_statistics import materialize_value_counts
from marginfold.operators.reshape import union_all
from marginfold.operators.versions import sum_per_key
from marginfold.roles import ColumnRoles
from marginfold.runtime import collect_at_most
from marginfold.sources.outputs import Outputs


class RunningSummary:
    """Maintains ``summary``, a histogram with narrow bins, and ``numbers``, the exact count of each numeric value.

    Each batch appends only its own counts to ``numbers``, in sorted order. Reads of that table are limited to the
    one or two bins that contain a median, and happen only if those bins hold more than one distinct value.
    """

    def __init__(self, outputs: Outputs, roles: ColumnRoles):
        key_columns = ["column_name", "number"]
        self.roles = roles
        self.ranges = outputs["summary"]
        self.numbers = outputs.keyed(
            "numbers",
            lambda df: sum_per_key(df, key_columns).sortWithinPartitions(key_columns),
        )

    def add(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch idempotently and return a summary of all batches so far for `compute_fit_statistics`."""
        batch_summary_df, _ = materialize_value_counts(
            summarise_features(valid_df, self.roles)
        )
        self.numbers.upsert(
            batch_summary_df.select("column_name", "number", "n").dropna(), batch_id
        )
        self.ranges.merge_in(
            batch_summary_df, batch_id, partial(merge_summaries, roles=self.roles)
        )

        (summary_df, _), column_window = materialize_value_counts(
            self.ranges.read()
        ), Window.partitionBy("column_name")
        rank_columns = {
            "reached": F.sum("n").over(column_window.orderBy("number")),
            "total": F.sum("n").over(column_window),
        }
        ranked_df = summary_df.filter("number IS NOT NULL").withColumns(rank_columns)
        median_bins_df = ranked_df.filter(
            "number < last_number AND 2 * reached >= total AND 2 * (reached - n) <= total"
        )
        for name, lower, upper in median_bins_df.select(
            "column_name", "number", "last_number"
        ).collect():
            in_bin = (F.col("column_name") == name) & F.col("number").between(
                lower, upper
            )
            exact_counts_df = (
                self.numbers.read().filter(in_bin).withColumn("n_present", F.col("n"))
            )
            summary_df = union_all(
                [summary_df.filter(~in_bin.eqNullSafe(True)), exact_counts_df]
            )
        return summary_df


def build_preprocessing_models(
    summary_df: DataFrame, roles: ColumnRoles
) -> tuple[CleanerModel, EncoderModel]:
    """Build the cleaner and encoder models that fitting on all summarised rows would produce."""
    statistics = {
        row.column_name: row
        for row in compute_fit_statistics(summary_df, roles).collect()
    }
    fill_values = {name: statistics[name].fill_text for name in roles.categories}
    fill_values |= {
        bins.source: statistics[bins.output].fill_number for bins in roles.bins
    }
    if empty_columns := [
        name for name, fill_value in fill_values.items() if fill_value is None
    ]:
        raise InsufficientDataError(
            f"There are no values to learn a fill from in: {', '.join(empty_columns)}."
        )
    category_counts = Counter()
    for row in collect_at_most(
        summary_df.filter(F.col("column_name").isin(*roles.categories)),
        MAX_INDICATORS,
        "values",
    ):
        category_counts[
            row.column_name,
            fill_values[row.column_name] if row.text is None else row.text,
        ] += row.n
    indicators = sorted(
        category_counts,
        key=lambda indicator: (roles.categories.index(indicator[0]), indicator[1]),
    )
    numeric_stats = [statistics[name] for name in roles.numeric_features]
    encoder = EncoderModel(
        numbers=roles.numeric_features,
        centres=[stats.centre for stats in numeric_stats],
        divisors=[stats.divisor for stats in numeric_stats],
        indicators=indicators,
        n_rows=summary_df.filter(F.col("column_name") == roles.features[0])
        .agg(F.sum("n"))
        .first()[0],
        varying=[stats.varies for stats in numeric_stats],
        indicator_rows=[category_counts[indicator] for indicator in indicators],
    )
    return (
        CleanerModel(fills=fill_values, **Cleaner.for_roles(roles).settings()),
        encoder,
    )
