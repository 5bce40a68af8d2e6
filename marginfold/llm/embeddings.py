"""Deduplicate embeddings: bucket by spherical k-means, compare cosine similarity in blocks, keep one per component.

Exact duplicates are first collapsed into one weighted row. Oversized cells are split into tiles, and each tile returns
only per-row link counts and a spanning forest, so a large duplicate group costs matrix multiplications but never
produces a row per pair. A pair that shares several cells is counted only in the cell with the lowest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.llm.cells import IVFIndex, l2_normalize
from marginfold.llm.columns import named
from marginfold.llm.components import connected_components
from marginfold.llm.tiles import assign_tiles, union_components
from marginfold.llm.workers import broadcast_worker_state, limit_arrow_batch_size
from marginfold.ml import blas
from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize

COSINE_THRESHOLD = 0.9


@dataclass(frozen=True)
class IndexSettings:
    """IVF index settings. Fitting uses at most ``sample_values`` vector elements; all rows are assigned and compared.

    The number of cells is about ``cells_per_root * sqrt(n_rows)``, which balances assignment and comparison cost,
    and is capped by the sample size. ``recall`` is the target for pairs exactly at the similarity threshold.
    """

    recall: float = 0.99
    cells_per_root: float = 2.0
    sample_rows_per_cell: int = 32
    sample_values: int = 8_000_000
    block_rows: int = 1024


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalised rows."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return l2_normalize(values.reshape(len(vectors), -1))


def _with_digest(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return ``id, vector, digest``, where ``digest`` is a 128-bit hash of the vector, or null if it is invalid."""
    vector = named(vector_column)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit("low"), vector).alias("low")
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    return df.select(named(id_column), vector, F.when(is_valid, digest)).toDF(
        "id", "vector", "digest"
    )


def _assign_cells(
    distinct_df: DataFrame, threshold: float, settings: IndexSettings
) -> Column:
    """Fit an index on the most common dimension and return cell ids. Other dimensions each get one negative id."""
    dim = F.size("vector")
    most_common = (
        distinct_df.groupBy(dim.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return F.array(-dim)
    index_dim, n_rows = most_common
    max_sample_rows = max(1, settings.sample_values // index_dim)
    n_cells = min(
        math.ceil(settings.cells_per_root * math.sqrt(n_rows)),
        math.ceil(max_sample_rows / 2),
    )
    sample_size = min(max_sample_rows, n_cells * settings.sample_rows_per_cell)
    # The digest is pseudo-random. Prefiltering on it stops every task from contributing a full sample to the top-k.
    candidates = distinct_df.filter(
        (dim == index_dim)
        & (F.pmod("digest.low", F.lit(n_rows)) < 2 * sample_size + 50)
    )
    sample = (
        candidates.orderBy("digest")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    with blas.single_threaded():
        index = IVFIndex.fit(
            _to_normalized_matrix(sample), n_cells, threshold, settings.recall
        )
    get_index = broadcast_worker_state(distinct_df.sparkSession, index)

    @F.arrow_udf("array<int>")
    def assign(vectors: pa.Array) -> pa.Array:
        non_null = vectors.drop_null()
        cell_ids = (
            get_index().assign(_to_normalized_matrix(non_null)).ravel()
            if len(non_null)
            else []
        )
        end_offsets = (
            np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
            * get_index().n_probes
        )
        return pa.ListArray.from_arrays(
            pa.array([0, *end_offsets], pa.int32()), pa.array(cell_ids, pa.int32())
        )

    return F.when(
        dim == index_dim, assign(F.when(dim == index_dim, F.col("vector")))
    ).otherwise(F.array(-dim))


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the weighted link count and tile-local component root of each row with links counted in this tile."""
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors = _to_normalized_matrix(tile["vector"])
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    src, dst = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    src, dst = left[src], right[dst]
    is_unique_pair = (sides[src] != 0) | (src < dst)
    src = src[is_unique_pair]
    dst = dst[is_unique_pair]
    if len(src):
        cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(nodes), -1)
        is_lowest_cell = ~_share_lower_cell(cells, tile["bucket"][0].as_py(), src, dst)
        src = src[is_lowest_cell]
        dst = dst[is_lowest_cell]
    weights = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = np.arange(len(nodes))
    union_components(roots, src, dst)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "n_links": weights.astype(np.int64)}
    ).filter(weights > 0)


def _share_lower_cell(
    cells: np.ndarray, cell_id: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    is_linked = np.zeros(len(cells), bool)
    is_linked[src] = is_linked[dst] = True
    positions = np.cumsum(is_linked) - 1
    cells = cells[is_linked]
    rows, probes = np.nonzero(cells < cell_id)
    lower_cells, columns = np.unique(cells[rows, probes], return_inverse=True)
    membership = np.zeros((len(cells), len(lower_cells)), np.float32)
    membership[rows, columns] = 1
    return (membership @ membership.T)[positions[src], positions[dst]] > 0


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Every link has a cosine similarity of at least ``threshold``; use `estimate_link_recall` to measure missed links.
    Vectors that are null, empty, all zero or contain a null or non-finite element are never linked, nor are vectors
    of different dimensions. A row is kept if its id equals ``component_id``, so duplicate rows get the same result.
    Rows with null ids are also linked, but are kept only if their component has no non-null id. Other columns are
    ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(df.sparkSession)
    hashed_df = _with_digest(df, id_column, vector_column)
    agg_exprs = [
        F.first("vector").alias("vector"),
        F.min("id").alias("first"),
        F.count("*").alias("copies"),
    ]
    distinct_df = materialize(
        hashed_df.filter(F.col("digest").isNotNull()).groupBy("digest").agg(*agg_exprs)
    )
    # Materialize node ids and cell assignments before they are used, so task retries cannot change them.
    index_cols = {
        "node": F.monotonically_increasing_id(),
        "cells": _assign_cells(distinct_df, threshold, settings),
    }
    distinct_df = materialize(distinct_df.withColumns(index_cols))

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    bucketed_df = distinct_df.select(
        "node", "copies", "vector", "cells", F.explode("cells").alias("bucket")
    )
    tiles = assign_tiles(bucketed_df, "node", settings.block_rows).groupBy(
        "bucket", "tile"
    )
    edges = materialize(
        tiles.applyInArrow(compare, "node long, other long, n_links long")
    )
    linked_df = materialize(
        distinct_df.select("node", "digest", "first", "copies")
        .join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .withColumns(
            {
                "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
                "root": F.coalesce("root", "node"),
            }
        )
        .filter(F.col("n_links") > 0)
    )
    min_ids_df = materialize(
        linked_df.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    components_df = lookup_join(linked_df, min_ids_df, ["root"], ["node"]).select(
        "digest", "n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        hashed_df.drop("vector"), materialize(components_df), ["digest"], ["id"]
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def estimate_link_recall(
    df: DataFrame,
    components_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    n_queries: int = 1000,
) -> float:
    """Estimate the fraction of true links counted in ``components_df``, using ``n_queries`` randomly sampled rows.

    Ground truth is computed by brute force against all rows. Ids must be unique. Returns 1 if no query has a link.
    """
    valid_df = _with_digest(df, id_column, vector_column).filter(
        F.col("digest").isNotNull()
    )
    queries = (
        valid_df.orderBy(F.xxhash64("id"))
        .limit(n_queries)
        .select("id", "vector")
        .collect()
    )
    queries_by_dim = {
        dim: l2_normalize(
            np.array(
                [vector for _, vector in queries if len(vector) == dim], np.float64
            )
        )
        for dim in {len(vector) for _, vector in queries}
    }

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, query_matrix in queries_by_dim.items():
                vectors = batch["vector"].filter(
                    batch["vector"].value_lengths().to_numpy() == dim
                )
                if len(vectors):
                    yield pa.record_batch(
                        {
                            "n": [
                                int(
                                    (
                                        _to_normalized_matrix(vectors) @ query_matrix.T
                                        >= threshold
                                    ).sum()
                                )
                            ]
                        }
                    )

    n_true = (
        valid_df.select("vector")
        .mapInArrow(count_matches, "n long")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    ) - len(queries)
    n_found = (
        components_df.filter(named(id_column).isin([row.id for row in queries]))
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found / n_true if n_true else 1.0
