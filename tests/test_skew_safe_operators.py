"""Skew-safe operators that split large groups return the same results as their naive, single-task equivalents."""

from datetime import datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginfold.operators import joins, order_statistics
from marginfold.operators.cumulative import add_cumulative_sums
from marginfold.operators.joins import (
    as_of_join,
    grid_join,
    lookup_join,
    add_running_max,
)
from marginfold.operators.order_statistics import compute_medians, count_values
from marginfold.operators.versions import get_latest_per_key
from marginfold.passengers import LABELLED, MODEL_RUNS, PREDICTION_LOG, SCORING
from marginfold.plans import runs, runs_sql
from marginfold.runtime import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    settings,
    write_table,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 40) AS key",
        "pmod(hash(id), 500) - 100 AS at",
        "nullif(hash(id, 1) % 50, 0) AS value",
    )


def test_medians_are_exact_across_partition_boundaries(spark):
    rng = np.random.default_rng(0)
    groups = [
        [5.0],
        [1.0, 2.0, 3.0, 10.0],
        [0.0] * 500 + [1.0] * 500,
        [1.0, np.inf, np.inf],
    ]
    groups += [rng.normal(size=size).tolist() for size in (2, 7, 400, 1001, 3000)]
    groups += [[0.0] * 700 + rng.exponential(size=700).tolist()]
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in enumerate(groups) for x in values],
        "key int, value double",
    )
    counts_df = count_values(df, ["key"])
    with settings(spark, NO_COALESCE_CONF):
        assert to_sorted_rows(compute_medians(counts_df, ["key"])) == [
            (k, len(xs), np.median(xs)) for k, xs in enumerate(groups)
        ]
        distinct_counts_df = (
            order_statistics._clamp_tails(counts_df, ["key"])
            .groupBy("key")
            .agg(F.count_distinct("value"))
        )
        assert max(n for _, n in to_sorted_rows(distinct_counts_df)) < 700


def test_running_max_matches_window_function(skewed):
    window_max = F.max("value").over(Window.partitionBy("key").orderBy("at"))
    actual = add_running_max(
        skewed, ["key"], "at", F.col("value"), F.expr("at DIV 7"), "best"
    )
    assert_same_rows(
        actual.select(*skewed.columns, "best"), skewed.withColumn("best", window_max)
    )


def test_as_of_join_matches_brute_force(skewed):
    left_df = skewed.filter("id < 600").drop("value")
    history_df = skewed.filter("id >= 600")
    history_rows = history_df.collect()

    def get_latest_entry(row):
        return max(
            (
                (h.at, h.id, h.value)
                for h in history_rows
                if h.key == row.key and h.at <= row.at
            ),
            default=None,
        )

    actual = as_of_join(
        left_df, history_df, ["key"], "at", F.expr("at DIV 7"), "entry"
    ).collect()
    assert len(actual) == 600 and all(
        row.entry == get_latest_entry(row) for row in actual
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    lookup_df = spark.range(30).selectExpr("id AS key", "repeat('x', id) AS text")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **NO_COALESCE_CONF}
    ):
        broadcast_df, shuffled_df = (
            lookup_join(skewed, lookup_df, ["key"], ["id"], threshold)
            for threshold in (10_000, 100)
        )
        assert "SortMergeJoin" not in get_physical_plan(
            broadcast_df
        ) and "SortMergeJoin" in get_physical_plan(shuffled_df)
        assert (
            shuffled_df.filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 5
        )
        for joined_df in (broadcast_df, shuffled_df):
            assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_latest_per_key_treats_null_as_oldest_and_keeps_null_values(spark):
    versions = [
        ("a", None, 9, "old", 1),
        ("a", 1, 1, "tied", 1),
        ("a", 1, 2, None, 1),
        ("b", None, 1, "only", 1),
    ]
    df = create_small_dataframe(
        spark, versions, "key string, at int, id int, text string, n bigint"
    )
    assert to_sorted_rows(get_latest_per_key(df, ["key"], ["at", "id"], ["n"])) == [
        ("a", 1, 2, None, 3),
        versions[-1],
    ]


def test_cumulative_sums_continue_across_partitions(spark, skewed):
    df = skewed.fillna(0)
    window = Window.partitionBy("key")
    window_sums = {
        "value_so_far": F.sum("value").over(window.orderBy("id")),
        "value_total": F.sum("value").over(window),
    }
    expected = df.withColumns(window_sums)
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            add_cumulative_sums(df, ["key"], ["id"], ["value"]).select(
                expected.columns
            ),
            expected,
        )


def test_grid_join_matches_inner_join(spark, skewed):
    left_df = skewed.select("key", "id").filter("id < 300")
    right_df = skewed.select("key", "at").filter("id > 2900")
    assert_same_rows(
        grid_join(left_df, right_df, ["key"], block_rows=7),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize(
    "job, sql, name, join",
    [
        (
            runs.tuning_gain,
            runs_sql.TUNING_GAIN,
            "grid_join",
            partial(grid_join, block_rows=20),
        ),
        (
            runs.accuracy_by_segment,
            runs_sql.SEGMENT_ACCURACY,
            "lookup_join",
            partial(lookup_join, broadcast_bytes=0),
        ),
    ],
    ids=["tuning_gain", "accuracy_by_segment"],
)
def test_hot_key_is_spread_across_partitions_without_aqe_skew_join(
    spark, tmp_path, monkeypatch, job, sql, name, join
):
    keys = [
        (run_id, passenger_id)
        for n in range(1, 1000)
        for run_id, passenger_id in [(n, "hot"), (n, str(n)), (0, str(n))]
    ] + [(0, "hot")]
    base_entry = {"actual": 1, "predicted": 1, "scored_at": datetime(2025, 3, 1)}
    base_passenger = {
        "home_planet": "A",
        "destination": "B",
        "vip": True,
        "cryo_sleep": True,
        "age": 1,
        "transported": True,
    }
    entries = [
        base_entry | {"entry_id": n, "run_id": run_id, "passenger_id": passenger_id}
        for n, (run_id, passenger_id) in enumerate(keys)
    ]
    model_kinds = enumerate(["baseline"] + ["tuned"] * 999)
    write_table(tmp_path, PREDICTION_LOG, entries)
    write_table(tmp_path, SCORING, [])
    write_table(
        tmp_path,
        LABELLED,
        [
            base_passenger | {"passenger_id": passenger_id}
            for run_id, passenger_id in keys
            if run_id == 0
        ],
    )
    write_table(
        tmp_path,
        MODEL_RUNS,
        [
            {"run_id": run_id, "study_id": 1, "model_kind": kind}
            for run_id, kind in model_kinds
        ],
    )
    partition_sizes = []

    def spy_join(*args):
        joined_df = join(*args)
        partition_sizes.extend(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(runs, name, spy_join)
    no_join_optimizations_conf = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, NO_COALESCE_CONF | no_join_optimizations_conf):
        assert_same_rows(job(spark, str(tmp_path)), run_sql(sql, tmp_path))
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)
