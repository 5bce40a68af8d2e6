"""Helpers for building input tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marginfold.sources.tables import InputTable

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def write_table(directory, table: InputTable, rows: list[dict]) -> None:
    """Write rows as a Parquet input table. Columns missing from a row are null."""
    columns = (column.split() for column in table.schema.split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table.path(str(directory)))


def run_sql(sql: str, directory) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1, f"{value + 0.0:.5e}")
    return (0, "") if value is None else (1, str(value))


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns in the same order, and the same rows in any order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in tables
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_jobs_concurrently(spark, jobs, input_dir: str) -> dict:
    """Run jobs in a thread pool and map each to a completed future of its collected result.

    Small jobs spend most of their time waiting, so this is much faster than running them sequentially.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, input_dir).toArrow(), job)
            for job in jobs
        }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_lines(output) -> list[list[str]]:
    """Return the lines of each CSV file in an output's current version."""
    return [
        path.read_text().splitlines()
        for path in sorted(Path(output.current_path()).glob("*.csv"))
    ]


def write_manifests(directory: Path, lines_df, line_terminator: str = "\n") -> None:
    """Write a pandas DataFrame of manifest lines as CSV files. Line numbers must be contiguous."""
    directory.mkdir(parents=True, exist_ok=True)
    for file_name, file_lines in lines_df.sort_values("line_no").groupby("file_name"):
        (directory / file_name).write_text(
            "".join(text + line_terminator for text in file_lines.line_text),
            "utf-8",
            newline="",
        )
