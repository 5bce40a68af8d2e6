"""Feature engineering jobs for the passenger data. All estimators are fitted on the valid labelled rows only."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.functions.values import missing_flags
from marginfold.ml.cleaning import Cleaner
from marginfold.ml.encoding import Encoder
from marginfold.ml.svm import KernelMap
from marginfold.ml.training_set import compute_pooled_variance, compute_scale_gamma
from marginfold.operators.reshape import union_with_source
from marginfold.operators.validation import require_no_missing, require_unique_keys
from marginfold.passengers import KEY, COLUMN_ROLES
from marginfold.plans.inputs import (
    clean_datasets,
    fit_transform_cleaner,
    get_quarantine_rows,
    read_raw_datasets,
    training_rows,
    filter_valid_datasets,
    read_valid_labelled,
)
from marginfold.runtime import run_in_parallel, create_small_dataframe
from marginfold.sources.outputs import Outputs

KERNEL_MAP_SIZE = 256


def _select_output_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the key, the label if present, and the given columns."""
    return df.select(KEY, *(["label"] if "label" in df.columns else []), *columns)


def validate_passengers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every value that fails validation, with its problem: 'too_low', 'infinite' or 'no_label'.

    Fails on a missing or mistyped column and on a null or duplicate id. Writes the invalid rows to ``quarantine``.
    """
    raw_datasets = read_raw_datasets(spark, input_dir)
    run_in_parallel(
        spark,
        [
            partial(require_unique_keys, df, COLUMN_ROLES.keys, name)
            for name, df in raw_datasets.items()
        ],
    )
    invalid_df = Outputs(spark, output_dir)["quarantine"].replace(
        get_quarantine_rows(**raw_datasets)
    )
    return invalid_df.select("dataset", KEY, F.inline("problems"))


def impute_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values of valid passengers with zero, the mode or the median age, and count them per row."""
    valid_datasets = filter_valid_datasets(read_raw_datasets(spark, input_dir))
    df = union_with_source("dataset", valid_datasets)
    imputed_columns = (
        Cleaner.for_roles(COLUMN_ROLES).fit(valid_datasets["labelled"]).filled(df)
    )
    n_filled = sum(
        flag.cast("int") for flag in missing_flags(df, COLUMN_ROLES.inputs).values()
    )
    return df.withColumns({**imputed_columns, "n_filled": n_filled}).select(
        "dataset", KEY, *COLUMN_ROLES.inputs, "n_filled"
    )


def clean_passengers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the valid passengers into ten non-null features: log amounts, age group and categories.

    Writes ``labelled``, ``scoring``, ``fills`` and ``quarantine``. If a feature still has missing values,
    the write fails before the existing table is replaced.
    """
    raw_datasets = read_raw_datasets(spark, input_dir)
    cleaner, cleaned_datasets = clean_datasets(raw_datasets)
    written_outputs = Outputs(spark, output_dir).replace(
        **{
            name: require_no_missing(
                _select_output_columns(df, *COLUMN_ROLES.features),
                COLUMN_ROLES.features,
            )
            for name, df in cleaned_datasets.items()
        },
        fills=cleaner.fill_table(spark),
        quarantine=get_quarantine_rows(**raw_datasets),
    )
    return union_with_source(
        "dataset", {name: written_outputs[name] for name in cleaned_datasets}
    )


def standard_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise the log amounts and age group using the labelled mean and population standard deviation."""
    _, cleaned_datasets = clean_datasets(read_raw_datasets(spark, input_dir))
    scaler = Encoder(numbers=COLUMN_ROLES.numeric_features).fit(
        cleaned_datasets["labelled"]
    )
    df = union_with_source("dataset", cleaned_datasets)
    return df.withColumns(scaler.z_scores(df)).select(
        "dataset", KEY, *COLUMN_ROLES.numeric_features
    )


def one_hot_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the categories using the sorted values of the labelled data; unseen values give all zeros."""
    _, cleaned_datasets = clean_datasets(read_raw_datasets(spark, input_dir))
    encoder = Encoder(categories=COLUMN_ROLES.categories).fit(
        cleaned_datasets["labelled"]
    )
    df = union_with_source("dataset", cleaned_datasets)
    return df.select("dataset", KEY, encoder.one_hot(df).alias("indicators"))


def feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each valid passenger's feature vector: six z-scores followed by the one-hot indicators.

    Writes ``labelled`` and ``scoring``, and saves the fitted stages as the ``PipelineModel`` ``encoding``.
    """
    outputs = Outputs(spark, output_dir)
    cleaner, cleaned_datasets = clean_datasets(read_raw_datasets(spark, input_dir))
    encoder = Encoder.for_roles(COLUMN_ROLES).fit(cleaned_datasets["labelled"])
    encoded_datasets = {
        name: _select_output_columns(encoder.transform(df), "features")
        for name, df in cleaned_datasets.items()
    }
    written_outputs = outputs.replace(
        **encoded_datasets, encoding=PipelineModel([cleaner, encoder])
    )
    return union_with_source(
        "dataset", {name: written_outputs[name] for name in encoded_datasets}
    )


def feature_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Describe each index of the feature vector: source column, category or scaling parameters, and row count."""
    return (
        Encoder.for_roles(COLUMN_ROLES)
        .fit(fit_transform_cleaner(read_valid_labelled(spark, input_dir)))
        .layout(spark)
    )


def gamma_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the default kernel gamma, 1 / (feature count * variance of all labelled feature matrix entries).

    The moments are derived from the fitted encoder, so the matrix is never materialised.
    """
    encoder = Encoder.for_roles(COLUMN_ROLES).fit(
        fit_transform_cleaner(read_valid_labelled(spark, input_dir))
    )
    mean, variance = encoder.fitted_moments()
    row = (
        encoder["n_rows"],
        len(mean),
        compute_pooled_variance(mean, variance),
        compute_scale_gamma(mean, variance),
    )
    return create_small_dataframe(
        spark, [row], "n_rows bigint, width int, cell_variance double, gamma double"
    )


def kernel_feature_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    map_size: int = KERNEL_MAP_SIZE,
) -> DataFrame:
    """Map each valid labelled passenger to a low-dimensional vector whose dot products approximate the kernel.

    Saves the ``PipelineModel`` ``kernel_map``, which applies the same mapping to other raw rows.
    """
    training_df = training_rows(spark, input_dir)
    stages = [
        Cleaner.for_roles(COLUMN_ROLES),
        Encoder.for_roles(COLUMN_ROLES),
        KernelMap(n_landmarks=map_size),
    ]
    pipeline_model = Pipeline(stages=stages).fit(training_df)
    Outputs(spark, output_dir)["kernel_map"].save(pipeline_model)
    return _select_output_columns(pipeline_model.transform(training_df), "mapped")
