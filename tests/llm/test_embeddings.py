"""Tests for near-duplicate vector clustering against a brute-force reference."""

import math

import numpy as np
import pytest

from marginfold.llm import jobs
from marginfold.llm.embeddings import (
    IndexSettings,
    estimate_link_recall,
    find_near_duplicate_vectors,
)
from marginfold.runtime import create_small_dataframe
from tests.helpers import to_sorted_rows
from tests.llm.helpers import find_component_roots, with_clashing_columns


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_duplicates_dense_clusters_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(400, 32))
    angles = np.arange(12)[:, None] * 0.17
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    cluster = random_vectors[0] + rng.normal(0, 0.05, (300, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                chain,
                cluster,
                cluster[:20],
                3 * random_vectors[:50],
                [random_vectors[7]] * 200,
            ]
        )
    )
    adjacency = build_adjacency_matrix(vectors)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())

    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())),
        settings=IndexSettings(block_rows=100),
    )
    assert to_sorted_rows(result) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]


def test_links_only_pairs_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalise_vectors(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalise_vectors(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9001, 0.8999], 2000)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    groups_df = find_near_duplicate_vectors(vectors_df)
    actual = groups_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() > 0.97 * expected.sum()
    assert estimate_link_recall(vectors_df, groups_df, n_queries=600) == pytest.approx(
        actual.sum() / expected.sum(), abs=0.03
    )
    assert (
        estimate_link_recall(
            vectors_df, groups_df.selectExpr("vec_id", "0 AS n_links"), n_queries=50
        )
        == 0
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, too_large_to_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (2, [1e-310, 2e-310]),
        (None, [-1.0, 0.0]),
    ]
    rows += [
        (3, [1.0, 2.0, 0.0]),
        (4, [1.0, 2.0, 0.1]),
        (5, [9.0]),
        *enumerate(invalid_vectors * 2, 10),
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(table(spark, rows), "n_links", "kept", "id", "vector")
    )
    assert to_sorted_rows(result) == [
        (None, 0, None, True),
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *[(n, 0, n, True) for n in (5, *range(10, 22))],
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=["empty", "single"])
def test_handles_empty_and_single_row_input(spark, rows):
    assert to_sorted_rows(find_near_duplicate_vectors(table(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)


def test_job_returns_link_count_for_every_vector(spark, small_dir):
    input_pdf = jobs.EMBEDDINGS.read(spark, small_dir).toPandas().sort_values("vec_id")
    expected = zip(
        input_pdf.vec_id,
        build_adjacency_matrix(np.stack(input_pdf.embedding).astype(float)).sum(axis=1),
    )
    assert to_sorted_rows(
        jobs.embedding_near_dedup(spark, small_dir).select("vec_id", "n_links")
    ) == list(expected)
