"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Arrange the m segments of two fingerprints in a ring. If their Hamming distance is at most d, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. That segment must be
identical in both, so bucketing by segment value captures every matching pair, and the longer chains prune a
bucket's candidate pairs before the full distance is computed. There are no false negatives.

Only distinct fingerprints are compared, large buckets are split into tiles, and each task returns a spanning forest
of the edges it finds, so neither exact nor near duplicates produce a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.llm.columns import (
    document_key,
    named,
    restore_columns,
    stash_columns,
    text_or_empty,
    drop_duplicate_rows,
)
from marginfold.llm.components import connected_components
from marginfold.llm.segments import Segmentation
from marginfold.llm.tiles import assign_tiles, union_components
from marginfold.llm.workers import limit_arrow_batch_size
from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
BUCKET_ROWS = 128
BLOCK_ROWS = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the XXH64 shingle hashes, duplicates included.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text_bytes or b"", shingle_words)
                for text_bytes in texts.to_pylist()
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_viable_chains(
    diff_bits: np.ndarray, start_segments: np.ndarray, segmentation: Segmentation
) -> np.ndarray:
    """Return the indices of pairs whose chains from ``start_segments`` meet the distance bound over half the ring."""
    masks = np.array(segmentation.masks, np.uint64)
    ring_masks = np.concatenate([masks, masks])
    chain_masks = masks
    indices = np.arange(len(diff_bits))
    for length in range(2, len(masks) // 2 + 2):
        chain_masks = chain_masks | ring_masks[length - 1 : length - 1 + len(masks)]
        is_viable = np.bitwise_count(
            diff_bits & chain_masks[start_segments]
        ) <= length * segmentation.max_distance // len(masks)
        indices = indices[is_viable]
        diff_bits = diff_bits[is_viable]
        start_segments = start_segments[is_viable]
    return indices


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans a batch boundary."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        tile_ids = _assign_tile_ids(combined)
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        carryover = [combined.slice(last_tile_start)]
    yield from carryover


def _assign_tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    buckets = batch["bucket"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.cumsum(
        np.concatenate(
            [[False], (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])]
        )
    )


def _iter_spanning_links(
    batches: Iterable[pa.RecordBatch], segmentation: Segmentation
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing rows at offsets 1, 2, ... within each tile, vectorized per batch."""
    key_segments = np.array(segmentation.keys).T
    for batch in _rebatch_by_tile(batches):
        fingerprints, sides, keys = (
            batch[name].to_numpy() for name in ("fingerprint", "side", "key")
        )
        bits = fingerprints.view(np.uint64)
        tile_ids = _assign_tile_ids(batch)
        tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
        roots = np.arange(len(fingerprints))
        active = np.flatnonzero(sides <= 0)
        for offset in count(1):
            active = active[active + offset < tile_ends[active]]
            if not len(active):
                break
            left = active[sides[active + offset] >= 0]
            diff_bits = bits[left] ^ bits[left + offset]
            for segments in key_segments:
                candidates = find_viable_chains(
                    diff_bits, segments[keys[left]], segmentation
                )
                matches = left[
                    candidates[
                        np.bitwise_count(diff_bits[candidates])
                        <= segmentation.max_distance
                    ]
                ]
                union_components(roots, matches, matches + offset)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )


def find_spanning_links(
    fingerprints: DataFrame, segmentation: Segmentation, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connected components as all matching pairs."""
    key_masks = F.array(*[F.lit(mask).cast("long") for mask in segmentation.key_masks])
    bucketed_df = fingerprints.select(
        "fingerprint", F.posexplode(key_masks).alias("key", "mask")
    ).select(
        "fingerprint",
        "key",
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    return (
        assign_tiles(bucketed_df, "fingerprint", block_rows)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(
            partial(_iter_spanning_links, segmentation=segmentation),
            "one long, other long",
        )
    )


def _with_group_min_key(
    docs: DataFrame, key: Column, text: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, first`` for each row, where ``first`` is the minimum key in its group."""
    limit_arrow_batch_size(docs.sparkSession)
    keyed_df = materialize(
        docs.select(
            key.alias("key"),
            simhash_fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df, n_distinct = materialize_with_count(
        keyed_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    segmentation = Segmentation.for_buckets(64, max_distance, n_distinct / BUCKET_ROWS)
    roots_df = connected_components(
        find_spanning_links(distinct_df, segmentation)
    ).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots_df, ["fingerprint"], ["key"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    groups_df = (
        with_root(distinct_df)
        .groupBy("root")
        .agg(F.min("key").alias("first"), F.sum("copies").alias("size"))
    )
    duplicate_groups_df = materialize(groups_df.filter(F.col("size") > 1).drop("size"))
    grouped_df = lookup_join(
        with_root(keyed_df), duplicate_groups_df, ["root"], ["key"]
    )
    return grouped_df.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts have fingerprint
    zero and are matched like any other. Duplicate rows each produce an output row. Rows with null ids are also
    matched, and a group with only null ids has a null ``component_id``. Other columns are ignored, and empty input
    gives empty output.
    """
    grouped_df = _with_group_min_key(
        docs, named(id_column), text_or_empty(text_column), shingle_words, max_distance
    )
    return grouped_df.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from `find_near_duplicate_groups`: the one with the minimum id.

    Null ids sort last, ties on id are broken by a hash of the text, and duplicate rows are collapsed to one.
    """
    docs = drop_duplicate_rows(docs, id_column, text_column)
    key = document_key(id_column, text_column)
    grouped_df = _with_group_min_key(
        docs, key, text_or_empty(text_column), shingle_words, max_distance
    )
    duplicates_df = materialize(
        grouped_df.filter(F.col("key") != F.col("first")).select(
            "key", F.lit(True).alias("surplus")
        )
    )
    flagged_df = lookup_join(
        stash_columns(docs, key=key), duplicates_df, ["key"], ["key"]
    )
    return restore_columns(flagged_df.filter(F.col("surplus").isNull()), docs)
