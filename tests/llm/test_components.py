"""Tests for the connected components, tiling and segmentation shared by the three deduplicators."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marginfold.llm import components
from marginfold.llm.segments import Segmentation
from marginfold.llm.tiles import assign_tiles, union_components
from marginfold.runtime import create_small_dataframe
from tests.llm.helpers import find_component_roots


def run_connected_components(spark, edges) -> dict:
    return dict(
        components.connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )


def expected_roots(edges) -> dict:
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


def test_handles_chains_stars_self_loops_and_duplicate_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1040), 40)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((9000, n) for n in range(2000, 2300)),
    ]
    edges += [(7000, 7000), (-5, 8000), (8000, -5)]
    assert run_connected_components(spark, edges) == expected_roots(edges)
    assert run_connected_components(spark, []) == {}


def test_components_match_when_parents_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(components, "PAIR_BYTES", 10**12)
    edges = [(1, 2), (3, 2), (10, 11), *((2, n) for n in range(100, 150))]
    assert run_connected_components(spark, edges) == expected_roots(edges)


def test_in_memory_union_find_matches_reference():
    edges = np.random.default_rng(0).integers(300, size=(250, 2))
    roots = np.arange(300)
    for batch in np.split(edges, 5):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == find_component_roots(range(300), edges.tolist())


def test_tiles_cover_each_pair_in_a_bucket_once_with_bounded_size(spark):
    members_df = spark.range(260).selectExpr(
        "id", "if(id < 200, 0, id % 7 + 1) AS bucket"
    )
    tiled_rows = assign_tiles(members_df, "id", block_rows=25).toPandas()
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for _, tile in tiled_rows.groupby(["bucket", "tile"])
        for left, right in combinations(tile.itertuples(), 2)
        if left.side + right.side == 0
    )
    bucket_by_id = dict(members_df.collect())
    assert pair_counts == Counter(
        frozenset((a, b))
        for a, b in combinations(bucket_by_id, 2)
        if bucket_by_id[a] == bucket_by_id[b]
    )
    assert tiled_rows.groupby(["bucket", "tile"]).size().max() < 80


@pytest.mark.parametrize("n_buckets", [0, 10**5, 10**8, 10**15])
def test_fingerprints_within_hamming_distance_share_a_key_for_any_bucket_count(
    n_buckets,
):
    segmentation = Segmentation.for_buckets(64, 4, n_buckets)
    rng = random.Random(0)
    assert sum(segmentation.masks) == 2**64 - 1
    for _ in range(200):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in segmentation.key_masks)
