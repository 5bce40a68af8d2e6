"""Parse CSV files with differing headers into typed records, tracking the file and line number of each.

Spark's CSV reader applies one column order to all files and cannot report the line number of a malformed record.
This module instead reads files as numbered *lines* (``file_name``, ``line_no``, ``line_text``; see
`marginfold.sources.line_reader`) and parses each line against its own file's header.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.functions.csv_text import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    matches,
    split_fields,
)
from marginfold.functions.values import evaluate_once
from marginfold.operators.joins import lookup_join
from marginfold.runtime import collect_at_most

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

TYPE_PATTERNS = {"boolean": BOOLEAN, "bigint": INTEGER, "double": NUMBER}
INFERRED_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}
LINE_KEY = ("file_name", "line_no")
MAX_COLUMNS = 10_000

# Schema inference picks the narrowest type that matches at least this fraction of a column's values.
MIN_TYPE_MATCH_FRACTION = 0.99


class CsvField(NamedTuple):
    """A declared column: its output name, its SQL type and its name in the CSV header."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class CsvSchema:
    """The schema of a set of CSV files. Records require a ``key``; files with the ``target`` column are labelled."""

    fields: tuple[CsvField, ...]
    key: str | None = None
    target: str | None = None
    missing_words: tuple[str, ...] = NULL_VALUES

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> dict[str, str]:
        return {field.name: field.header for field in self.fields}


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` fields: null if its first line is malformed, no row if it is empty or missing."""
    header_lines = lines.filter("line_no = 1 AND line_text != ''")
    return header_lines.select(
        "file_name", split_fields(F.col("line_text")).alias("header")
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter("line_no != 1 AND line_text != ''")


def _split_records(lines: DataFrame) -> DataFrame:
    return filter_record_lines(lines).withColumn(
        "fields", split_fields(F.col("line_text"))
    )


def _malformed_reason() -> Column:
    field_count_mismatch = F.expr("size(fields) IS DISTINCT FROM n_fields")
    return F.when(F.col("fields").isNull(), "quoting").when(
        field_count_mismatch, "field_count"
    )


def parse_lines(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse record lines into typed columns and a ``labelled`` flag. Rejected lines get ``line_text`` and ``reason``.

    The reason is the first failed check among 'quoting', 'field_count', 'bad_value' and 'no_id'. Columns are
    resolved by the first exact header match; missing columns are null and undeclared ones are ignored.
    """
    declared_headers = F.lit([field.header for field in schema.fields]).cast(
        "array<string>"
    )
    file_layouts = _parse_headers(lines).select(
        "file_name",
        F.size("header").alias("n_fields"),
        F.transform(
            declared_headers,
            lambda name: F.array_position("header", name).cast("int") - 1,
        ).alias("places"),
    )
    null_values = F.lit(list(schema.missing_words))

    def get_field_value(position: Column) -> Column:
        raw_value = F.get("fields", position)
        return F.when(~F.array_contains(null_values, raw_value), raw_value)

    # Using one array for all declared columns keeps the generated code small enough for the JVM to compile it.
    aligned_df = _split_records(
        lookup_join(lines, file_layouts, ["file_name"], ["line_no"])
    ).withColumn("texts", F.transform("places", get_field_value))
    raw_cols = {
        field.name: F.expr(f"get(texts, {index})")
        for index, field in enumerate(schema.fields)
    }
    type_checks = [
        matches(raw_cols[name], TYPE_PATTERNS[dtype])
        for name, dtype, _ in schema.fields
        if dtype != "string"
    ]
    reason = (
        _malformed_reason()
        .when(~reduce(and_, type_checks, F.lit(True)), "bad_value")
        .when(raw_cols[schema.key].isNull() if schema.key else F.lit(False), "no_id")
    )
    parsed_df = aligned_df.select(
        *LINE_KEY,
        "line_text",
        evaluate_once(reason).alias("reason"),
        F.expr(
            f"places[{schema.names.index(schema.target)}] >= 0"
            if schema.target
            else "false"
        ).alias("labelled"),
        *(
            raw_cols[name].try_cast(dtype).alias(name)
            for name, dtype, _ in schema.fields
        ),
    )
    return parsed_df.withColumn("line_text", F.expr("nvl2(reason, line_text, null)"))


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records from the output of `parse_lines`."""
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of `parse_lines`, with their raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "line_text", "reason"
    )


def _count_type_matches(lines: DataFrame, null_values: tuple[str, ...]) -> DataFrame:
    """Compute ``n_values``, ``n_missing`` and the number of values matching each type, per file and header field.

    Values are aggregated before the join with the headers, so it sees only a few rows per file of any size.
    """
    value = F.col("value")

    def explode_fields(array_col: str, alias: str) -> list[Column | str]:
        return [
            "file_name",
            F.size(array_col).alias("n_fields"),
            F.posexplode_outer(array_col).alias("place", alias),
        ]

    join_keys = ["file_name", "n_fields", "place"]
    count_exprs = {"n_values": F.count(value), "n_missing": F.count_if(value.isNull())}
    count_exprs |= {
        f"n_{dtype}": F.count_if(matches(value, pattern))
        for dtype, pattern in TYPE_PATTERNS.items()
    }
    counts_df = (
        _split_records(lines)
        .select(*explode_fields("fields", "value"))
        .withColumn("value", F.when(~value.isin(*null_values), value))
        .groupBy(*join_keys)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    headers_df = (
        _parse_headers(lines)
        .select(*explode_fields("header", "column_name"))
        .filter("place IS NOT NULL")
    )
    return headers_df.join(counts_df, join_keys, "left").fillna(0, list(count_exprs))


def infer_types(
    lines: DataFrame, null_values: tuple[str, ...] = NULL_VALUES
) -> DataFrame:
    """Return ``n_values``, ``n_missing`` and the narrowest type that fits all values, per file and header field.

    Integer columns with nulls are inferred as 'double', as are columns with no values. Lines with malformed
    quoting or a field count that differs from the header's are ignored.
    """
    return _count_type_matches(lines, null_values).selectExpr(
        "file_name",
        "place + 1 AS column_no",
        "column_name",
        "n_values",
        "n_missing",
        """CASE WHEN n_values = 0 THEN 'double'
                WHEN n_boolean = n_values THEN 'boolean'
                WHEN n_bigint = n_values AND n_missing = 0 THEN 'integer'
                WHEN n_double = n_values THEN 'double'
                ELSE 'string' END AS inferred_type""",
    )


def infer_schema(
    lines: DataFrame,
    null_values: tuple[str, ...] = NULL_VALUES,
    min_match_fraction: float = MIN_TYPE_MATCH_FRACTION,
) -> CsvSchema:
    """Infer a merged schema for all files, with the narrowest type matching ``min_match_fraction`` of each column.

    A column is 'bigint' only if all its numeric values are integers. Column names are converted to snake case and
    ordered by first appearance, with files sorted by name.
    """
    sum_exprs = [
        F.sum(f"n_{dtype}").alias(dtype) for dtype in ("values", *TYPE_PATTERNS)
    ]
    first_seen = F.expr("min(struct(file_name, place)) AS first_seen")
    header_stats = (
        _count_type_matches(lines, null_values)
        .groupBy("column_name")
        .agg(first_seen, *sum_exprs)
    )
    fields = []
    used_names = {*LINE_KEY, "line_text", "reason", "labelled"}
    for column in sorted(
        collect_at_most(header_stats, MAX_COLUMNS, "headers"),
        key=lambda row: row.first_seen,
    ):
        name = re.sub(
            r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+", "_", column.column_name
        ).lower()
        while not name or name in used_names:
            name += "_"
        used_names.add(name)
        if column["double"] >= min_match_fraction * column["values"]:
            dtype = "bigint" if column["bigint"] == column["double"] > 0 else "double"
        else:
            dtype = (
                "boolean"
                if column["boolean"] >= min_match_fraction * column["values"]
                else "string"
            )
        fields.append(CsvField(name, dtype, column.column_name))
    return CsvSchema(tuple(fields), missing_words=null_values)


def parse_typed_fields(
    lines: DataFrame, types_df: DataFrame, null_values: tuple[str, ...] = NULL_VALUES
) -> tuple[DataFrame, DataFrame]:
    """Return one row per field of each well-formed line, and the malformed lines with their rejection reasons.

    ``types_df`` is the output of `infer_types`. Each value is stored in ``boolean_value``, ``integer_value``,
    ``double_value`` or ``string_value``, according to the type inferred for its column in its own file.
    """
    layout_expr = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name", "inferred_type"))
    )
    file_layouts = types_df.groupBy("file_name").agg(
        layout_expr.alias("layout"), F.count("*").alias("n_fields")
    )
    parsed_df = _split_records(
        lookup_join(lines, file_layouts, ["file_name"], ["line_no"])
    ).withColumn("reason", _malformed_reason())
    fields_df = parsed_df.select(
        *LINE_KEY,
        F.inline(F.when(F.col("reason").isNull(), F.arrays_zip("layout", "fields"))),
    )
    raw_value = F.when(~F.col("fields").isin(*null_values), F.col("fields"))
    value_cols = [
        F.when(F.col("layout.inferred_type") == name, raw_value.try_cast(dtype)).alias(
            f"{name}_value"
        )
        for name, dtype in INFERRED_TYPES.items()
    ]
    return fields_df.select(*LINE_KEY, "layout.*", *value_cols), get_rejected_lines(
        parsed_df
    )


def pivot_file_fields(
    fields_df: DataFrame, types_df: DataFrame, file_name: str
) -> DataFrame:
    """Pivot one file's rows from `parse_typed_fields` into ``line_no`` followed by that file's typed columns."""
    file_filter = F.col("file_name") == file_name
    columns = sorted(
        collect_at_most(types_df.filter(file_filter), MAX_COLUMNS, "columns"),
        key=lambda column: column.column_no,
    )
    agg_exprs = [
        F.max(
            F.when(F.col("column_no") == c.column_no, F.col(f"{c.inferred_type}_value"))
        )
        for c in columns
    ]
    if not agg_exprs:
        raise FileNotFoundError(f"{file_name} was not loaded.")
    return (
        fields_df.filter(file_filter)
        .groupBy("line_no")
        .agg(*agg_exprs)
        .toDF("line_no", *(c.column_name for c in columns))
    )
