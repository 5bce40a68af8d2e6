"""Parquet input tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marginfold.errors import SchemaError
from marginfold.sources.files import escape_glob

TYPE_FAMILIES = (IntegralType, FractionalType, (TimestampType, TimestampNTZType))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    same_family = any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in TYPE_FAMILIES
    )
    return same_family or actual.simpleString() == expected.simpleString()


def enforce_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Raise `SchemaError` on missing or incompatible columns; cast those that differ only in width or time zone."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in StructType.fromDDL(schema):
        name, expected_type = field.name, field.dataType
        if name not in actual_types:
            errors.append(f"{name} is absent")
        elif not _is_compatible_type(actual_types[name], expected_type):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
        elif actual_types[name].simpleString() != expected_type.simpleString():
            casts[name] = F.col(name).cast(expected_type)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}.")
    return df.withColumns(casts) if casts else df


@dataclass(frozen=True)
class InputTable:
    """A table stored as the Parquet file or directory ``<name>.parquet`` in an input directory."""

    name: str
    schema: str

    def path(self, input_dir: str) -> str:
        return f"{input_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the table and enforce its schema."""
        return enforce_schema(
            spark.read.parquet(escape_glob(self.path(input_dir))),
            self.schema,
            self.name,
        )

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream."""
        # Spark treats a plain path as a directory. A glob with one alternative can also match a single file.
        pattern = f"{escape_glob(input_dir)}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(pattern)
