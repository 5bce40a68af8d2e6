from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginfold.errors import DataError
from marginfold.operators import sampling
from marginfold.operators.sampling import (
    compute_fold_sizes,
    compute_train_sizes,
    assign_stratified_folds,
    assign_stratified_split,
    assign_hash_split,
)
from tests.helpers import get_physical_plan, to_sorted_rows

CLASS_SIZES = st.dictionaries(st.integers(0, 4), st.integers(1, 300), min_size=1)


def create_labeled_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr("id", "int(id % 10 < 3) AS label")


@given(CLASS_SIZES)
def test_train_sizes_are_proportional_and_hold_out_20_percent_rounded_up(class_sizes):
    total = sum(class_sizes.values())
    train_sizes = compute_train_sizes(class_sizes)
    n_train = total - (total + 4) // 5
    assert sum(train_sizes.values()) == n_train
    assert all(
        abs(train_sizes[label] - n_train * size / total) < 1
        for label, size in class_sizes.items()
    )


def test_train_size_rounding_breaks_ties_by_lowest_label():
    assert compute_train_sizes({1: 2, 0: 2}) == {0: 2, 1: 1}


@given(CLASS_SIZES, st.integers(1, 7))
def test_fold_sizes_match_round_robin_assignment(class_sizes, n_folds):
    sorted_labels = sorted(Counter(class_sizes).elements())
    expected = Counter(
        (label, index % n_folds) for index, label in enumerate(sorted_labels)
    )
    assert compute_fold_sizes(class_sizes, n_folds) == {
        label: [expected[label, k] for k in range(n_folds)] for label in class_sizes
    }


@pytest.mark.parametrize("n_rows", [0, 1, 2, 7, 20_003])
def test_assigned_folds_match_computed_sizes(spark, n_rows):
    class_sizes = Counter(int(row_id % 10 < 3) for row_id in range(n_rows))
    train_sizes = compute_train_sizes(class_sizes)
    expected = Counter(
        {
            (label, None): size - train_sizes[label]
            for label, size in class_sizes.items()
        }
    )
    for label, fold_sizes in compute_fold_sizes(train_sizes, 5).items():
        expected.update({(label, fold): size for fold, size in enumerate(fold_sizes)})
    assert (
        Counter(
            to_sorted_rows(
                assign_stratified_folds(
                    create_labeled_df(spark, n_rows), ["id"]
                ).select("label", "fold")
            )
        )
        == expected
    )


def test_split_depends_on_seed_but_not_on_order_partitioning_or_pass_count(
    spark, monkeypatch
):
    df = create_labeled_df(spark, 5000)
    expected = to_sorted_rows(assign_stratified_folds(df, ["id"]))
    assert to_sorted_rows(assign_stratified_folds(df, ["id"], seed=1)) != expected
    assert to_sorted_rows(assign_stratified_split(df, ["id"])) == [
        (key, label, split) for key, label, _, split in expected
    ]

    monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(sampling, "LISTED_DRAWS", 2)
    assert (
        to_sorted_rows(
            assign_stratified_folds(df.orderBy(-df.id).repartition(3), ["id"])
        )
        == expected
    )


def test_holdout_is_uniformly_distributed_over_ids(spark):
    holdout_df = assign_stratified_split(
        create_labeled_df(spark, 20_000), ["id"]
    ).filter("split_name = 'holdout'")
    assert all(
        330 < n < 470
        for _, n in to_sorted_rows(
            holdout_df.groupBy((holdout_df.id / 2000).cast("int")).count()
        )
    )


def test_splitting_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        assign_stratified_folds(create_labeled_df(spark, 100), ["id"])
    )


def test_rows_with_same_key_get_same_fold(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id", "0 AS label")
    assert assign_stratified_folds(df, ["id"]).filter("id = 0").distinct().count() == 1


def test_stratified_split_fails_on_null_label(spark):
    with pytest.raises(DataError, match="without a label"):
        assign_stratified_split(
            spark.range(3).selectExpr("id", "nullif(id, 2) AS label"), ["id"]
        )


def test_hash_split_is_stable_when_rows_are_added(spark):
    small_rows, large_rows = (
        to_sorted_rows(assign_hash_split(create_labeled_df(spark, n_rows), ["id"]))
        for n_rows in (1000, 10_000)
    )
    assert large_rows[:1000] == small_rows
    assert Counter(split for _, _, split in large_rows)["holdout"] == pytest.approx(
        2000, abs=150
    )
