"""Tests for cleaning, encoding and validation on a ten-row dataset with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from marginfold.errors import DataError, InsufficientDataError, SchemaError
from marginfold.ml.cleaning import Cleaner
from marginfold.ml.encoding import Encoder
from marginfold.operators import order_statistics
from marginfold.operators.fit_statistics import (
    compute_fit_statistics,
    summarise_features,
)
from marginfold.operators.validation import (
    filter_invalid_rows,
    require_no_missing,
    filter_valid_rows,
)
from marginfold.passengers import LABELLED, SCORING
from marginfold.plans import features
from marginfold.roles import Bins, ColumnRoles
from marginfold.runtime import create_small_dataframe
from marginfold.sources.outputs import Outputs
from marginfold.sources.tables import enforce_schema
from tests.helpers import to_sorted_rows, write_table

SCHEMA = "id int, origin string, dormant boolean, age double, spend double, fixed double, outcome boolean"
ROLES = ColumnRoles(
    keys=("id",),
    target="outcome",
    amounts=("spend", "fixed"),
    categories=("origin", "dormant"),
    bins=(Bins("age", "age_group", -1, (12, 25, 60)),),
)
ROWS = [
    (1, "B", True, 0.0, 0.0, 0.0, True),
    (2, "A", False, 12.0, 1.0, 0.0, False),
    (3, "B", True, 12.5, None, 0.0, True),
    (4, "A", False, 25.0, 9.0, 0.0, False),
    (5, None, None, 26.0, 99.0, 0.0, True),
    (6, None, True, 60.0, 0.0, 0.0, False),
    (7, None, False, 61.0, 999.0, 0.0, True),
    (8, "C", None, 79.0, 0.0, math.nan, False),
    (9, "C", True, None, 0.0, 0.0, True),
    (10, "D", False, math.nan, 0.0, 0.0, True),
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def cleaner(rows):
    return Cleaner.for_roles(ROLES).fit(rows)


@pytest.fixture(scope="module")
def encoder(rows, cleaner):
    return Encoder.for_roles(ROLES).fit(cleaner.transform(rows))


def test_imputation_uses_smallest_tied_mode_and_interpolated_median(cleaner):
    assert cleaner["fills"] == {"origin": "A", "dormant": "false", "age": 25.5}


def test_high_cardinality_path_gives_same_fill_values_and_statistics(
    rows, cleaner, encoder, monkeypatch
):
    monkeypatch.setattr(order_statistics, "FEW_VALUES", 3)
    assert Cleaner.for_roles(ROLES).fit(rows)["fills"] == cleaner["fills"]

    stats = {
        row.column_name: row
        for row in compute_fit_statistics(
            summarise_features(rows, ROLES), ROLES
        ).collect()
    }
    assert (stats["origin"].fill_text, stats["age_group"].fill_number) == ("A", 25.5)
    assert [stats[name].centre for name in encoder["numbers"]] == pytest.approx(
        encoder["centres"]
    )
    assert [stats[name].divisor for name in encoder["numbers"]] == pytest.approx(
        encoder["divisors"]
    )


def test_bins_are_right_inclusive(rows, cleaner):
    cleaned_df = cleaner.transform(rows)
    assert [
        group for _, group in to_sorted_rows(cleaned_df.select("id", "age_group"))
    ] == [0, 0, 1, 1, 2, 2, 3, 3, 2, 2]
    assert "age" not in cleaned_df.columns


def test_scaling_divides_by_population_stddev_or_one_for_constant_columns(encoder):
    assert encoder["centres"] == pytest.approx([1.450866, 0, 1.6])
    assert encoder["divisors"] == pytest.approx([2.316396, 1, 1.019804])


def test_constant_column_scales_to_zero_despite_floating_point_error(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS x")
    assert to_sorted_rows(
        Encoder(numbers=["x"]).fit(df).transform(df).select("features").distinct()
    ) == [([0.0],)]


def test_one_hot_indicators_are_sorted_and_unseen_category_encodes_as_zeros(
    spark, cleaner, encoder
):
    new_rows = [
        (row_id, origin, True, 1.0, 0.0, 0.0, None)
        for row_id, origin in enumerate(["D", "Z", None])
    ]
    encoded_df = encoder.transform(
        cleaner.transform(create_small_dataframe(spark, new_rows, SCHEMA))
    )
    indicators = [row.features[3:] for row in encoded_df.collect()]
    assert indicators == [[0, 0, 0, 1, 0, 1], [0, 0, 0, 0, 0, 1], [1, 0, 0, 0, 0, 1]]


def test_large_vocabulary_is_one_hot_encoded_up_to_max_indicators(spark):
    df = spark.range(300).selectExpr("id", "lpad(id, 3, '0') AS code")
    encoded_df = Encoder(categories=["code"]).fit(df).transform(df)
    assert all(
        row.features == [index == row.id for index in range(300)]
        for row in encoded_df.collect()
    )
    with pytest.raises(DataError, match="more than 299 category values"):
        Encoder(categories=["code"], max_indicators=299).fit(df)


@pytest.mark.parametrize(
    "column, value", [("age", -1.0), ("spend", -1.0), ("spend", math.inf)]
)
def test_cleaning_fails_on_rows_that_validation_rejects(rows, cleaner, column, value):
    corrupted_df = rows.withColumn(
        column, F.when(F.col("id") == 4, value).otherwise(F.col(column))
    )
    with pytest.raises(Exception, match=f"{column} must be"):
        cleaner.transform(corrupted_df).collect()
    assert [
        (row.id, row.problems[0].column_name)
        for row in filter_invalid_rows(corrupted_df, ROLES).collect()
    ] == [(4, column)]
    assert len(cleaner.transform(filter_valid_rows(corrupted_df, ROLES)).collect()) == 9


@pytest.mark.parametrize(
    "column, nothing", [("origin", "string(null)"), ("age", "double('nan')")]
)
def test_imputation_fails_when_all_values_are_missing(rows, column, nothing):
    with pytest.raises(InsufficientDataError, match=column):
        Cleaner.for_roles(ROLES).fit(rows.withColumn(column, F.expr(nothing)))


@pytest.mark.parametrize("column", ["origin", "fixed"])
def test_completeness_check_fails_on_null_and_nan(rows, column):
    assert require_no_missing(rows, ["id", "outcome"]).count() == 10
    with pytest.raises(Exception, match="A value is missing"):
        require_no_missing(rows, ["id", column]).count()


def test_enforce_schema_widens_types_and_rejects_mismatches(spark):
    df = spark.range(1).selectExpr("int(id) AS a", "'1' AS b")
    assert enforce_schema(df, "a bigint, b string", "t").dtypes == [
        ("a", "bigint"),
        ("b", "string"),
    ]
    with pytest.raises(SchemaError, match="b is string, not double; c is absent"):
        enforce_schema(df, "a bigint, b double, c string", "t")


@pytest.mark.parametrize("ids", [["a", None], ["a", "b", "a"]])
def test_validation_fails_on_null_or_duplicate_key(spark, tmp_path, ids):
    write_table(tmp_path, LABELLED, [{"passenger_id": "a"}])
    write_table(
        tmp_path, SCORING, [{"passenger_id": passenger_id} for passenger_id in ids]
    )
    with pytest.raises(DataError, match="scoring has a null or repeated key"):
        features.validate_passengers(spark, str(tmp_path))


def test_cleaning_writes_every_passenger_to_exactly_one_table(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        features.clean_passengers(spark, awkward_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    for name, table in (("labelled", LABELLED), ("scoring", SCORING)):
        quarantined_df = outputs["quarantine"].read().filter(F.col("dataset") == name)
        written_df = (
            outputs[name]
            .read()
            .select("passenger_id")
            .union(quarantined_df.select("passenger_id"))
        )
        assert to_sorted_rows(written_df) == to_sorted_rows(
            table.read(spark, awkward_dir).select("passenger_id")
        )
    assert outputs["fills"].read().count() == 5
