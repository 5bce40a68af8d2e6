import pytest
from pyspark.sql import functions as F

from marginfold.errors import DataError
from marginfold.ml import stored
from marginfold.ml.stored import StoredModelBatch, margins_of_all
from marginfold.operators.validation import filter_valid_rows
from marginfold.passengers import COLUMN_ROLES, SAVED_MODELS, SCORING, SUPPORT_VECTORS
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture
def tables(spark, awkward_dir):
    return {
        "models": SAVED_MODELS.read(spark, awkward_dir),
        "vectors": SUPPORT_VECTORS.read(spark, awkward_dir),
    }


@pytest.fixture
def valid(spark, awkward_dir):
    return filter_valid_rows(SCORING.read(spark, awkward_dir), COLUMN_ROLES)


def test_sharded_broadcast_matches_single_broadcast(tables, valid):
    unsharded = StoredModelBatch(**tables, roles=COLUMN_ROLES)
    sharded = StoredModelBatch(**tables, roles=COLUMN_ROLES, shard_numbers=70)
    assert_same_rows(sharded.margins(valid), unsharded.margins(valid))

    def get_nearest_vectors(models):
        return models.neighbours(valid, 3).select(
            "passenger_id", "model_id", "neighbours.vector_id"
        )

    assert_same_rows(get_nearest_vectors(sharded), get_nearest_vectors(unsharded))


@pytest.mark.parametrize("page_size", [1, 2])
def test_paginated_scoring_matches_single_scan(tables, valid, monkeypatch, page_size):
    expected = margins_of_all(valid, **tables, roles=COLUMN_ROLES)
    monkeypatch.setattr(stored, "MODELS_PER_SCAN", page_size)
    assert_same_rows(margins_of_all(valid, **tables, roles=COLUMN_ROLES), expected)


def test_all_models_score_in_one_scan_without_shuffle(tables, valid):
    plan = get_physical_plan(
        StoredModelBatch(**tables, roles=COLUMN_ROLES).margins(valid)
    )
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "table, column, damage, message",
    [
        ("models", "means", "slice(means, 1, 5)", "6 means and scales"),
        ("models", "scales", "concat(slice(scales, 1, 5), array(0D))", "scale of 0"),
        ("models", "means", "concat(slice(means, 1, 5), array(null))", "nulls"),
        ("models", "indicators", "array_append(indicators, string(null))", "nulls"),
        (
            "models",
            "indicators",
            "array_append(indicators, 'vip=false')",
            "wrong length",
        ),
        (
            "vectors",
            "coords",
            "if(vector_id = -3, slice(coords, 2, 99), coords)",
            "wrong length",
        ),
        (
            "vectors",
            "coords",
            "transform(coords, x -> if(vector_id = -3, null, x))",
            "nulls",
        ),
    ],
)
def test_corrupt_models_fail_before_scoring(tables, table, column, damage, message):
    tables[table] = tables[table].withColumn(column, F.expr(damage))
    with pytest.raises(DataError, match=message):
        StoredModelBatch(**tables, roles=COLUMN_ROLES)


def test_empty_model_table_returns_no_margins_and_newest_raises(tables, valid):
    tables["models"] = tables["models"].limit(0)
    assert StoredModelBatch(**tables, roles=COLUMN_ROLES).margins(valid).isEmpty()
    with pytest.raises(DataError, match="no stored model"):
        StoredModelBatch.newest(**tables, roles=COLUMN_ROLES)
