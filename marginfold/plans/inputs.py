"""Shared helpers for reading, validating and cleaning the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginfold.ml.cleaning import Cleaner, CleanerModel
from marginfold.ml.stored import StoredModelBatch
from marginfold.operators.reshape import union_with_source
from marginfold.operators.validation import filter_invalid_rows, filter_valid_rows
from marginfold.passengers import (
    KEY,
    LABELLED,
    MANIFEST_LINES,
    COLUMN_ROLES,
    SAVED_MODELS,
    SCORING,
    SUPPORT_VECTORS,
)
from marginfold.runtime import create_small_dataframe, repartition_small_scan
from marginfold.sources import files
from marginfold.sources.line_reader import (
    CSV_FILES,
    FileSelection,
    read_lines,
    unread_files,
)

Datasets = dict[str, DataFrame]


def read_raw_datasets(spark: SparkSession, input_dir: str) -> Datasets:
    """Read the 'labelled' and 'scoring' datasets and validate their schemas."""
    return {
        "labelled": LABELLED.read(spark, input_dir),
        "scoring": SCORING.read(spark, input_dir),
    }


def filter_valid_datasets(raw_datasets: Datasets) -> Datasets:
    return {
        name: filter_valid_rows(df, COLUMN_ROLES) for name, df in raw_datasets.items()
    }


def get_quarantine_rows(**raw_datasets: DataFrame) -> DataFrame:
    """Return the invalid rows of the named datasets, with their validation problems."""
    return union_with_source(
        "dataset",
        {
            name: filter_invalid_rows(df, COLUMN_ROLES)
            for name, df in raw_datasets.items()
        },
    )


def clean_datasets(raw_datasets: Datasets) -> tuple[CleanerModel, Datasets]:
    """Fit a cleaner on the valid labelled rows and return it with the cleaned valid rows of every dataset."""
    valid_datasets = filter_valid_datasets(raw_datasets)
    cleaner = Cleaner.for_roles(COLUMN_ROLES).fit(valid_datasets["labelled"])
    return cleaner, {name: cleaner.transform(df) for name, df in valid_datasets.items()}


def read_valid_labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_valid_rows(LABELLED.read(spark, input_dir), COLUMN_ROLES)


def training_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the key, ``label`` and model inputs of the valid labelled rows, prepared for repeated scans in training."""
    return repartition_small_scan(
        read_valid_labelled(spark, input_dir).select(
            KEY, "label", *COLUMN_ROLES.inputs
        ),
        reused=True,
    )


def fit_transform_cleaner(valid_df: DataFrame) -> DataFrame:
    return Cleaner.for_roles(COLUMN_ROLES).fit(valid_df).transform(valid_df)


def read_manifest_lines(
    spark: SparkSession, input_dir: str, selection: FileSelection = CSV_FILES
) -> DataFrame:
    """Read numbered manifest lines from the ``manifest_lines`` table if it exists, otherwise from the CSV files."""
    if files.exists(spark, MANIFEST_LINES.path(input_dir)):
        return MANIFEST_LINES.read(spark, input_dir)
    return read_lines(spark, input_dir, selection)


def find_skipped_manifests(
    input_dir: str, selection: FileSelection, lines: DataFrame
) -> DataFrame:
    """List the files that `read_manifest_lines` read no lines from. Empty if the ``manifest_lines`` table exists."""
    spark = lines.sparkSession
    if files.exists(spark, MANIFEST_LINES.path(input_dir)):
        return create_small_dataframe(spark, [], "file_name string, reason string")
    return unread_files(spark, input_dir, selection, lines)


def read_model_tables(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SAVED_MODELS.read(spark, input_dir), SUPPORT_VECTORS.read(spark, input_dir)


def load_latest_model(spark: SparkSession, input_dir: str) -> StoredModelBatch:
    return StoredModelBatch.newest(*read_model_tables(spark, input_dir), COLUMN_ROLES)
