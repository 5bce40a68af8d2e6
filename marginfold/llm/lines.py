"""Exact and fuzzy line deduplication across a corpus, using only DataFrame operations.

Two lines are linked if their normalized forms are equal or have a high edit similarity. The first occurrence in each
connected component is kept. Each stage narrows the search:

1. Exact duplicates are reduced to their first occurrence.
2. Lines that match on an LSH band of their character n-gram MinHashes share a block. Two lines in a block are a
   candidate pair if they pass the length, character count and sketch prefilters. Sketches also encode n-gram positions.
3. Each line is verified against one candidate and, in hot blocks, against its neighbour. This connects most of a
   near-duplicate cluster with a linear number of comparisons.
4. All candidate pairs that are still unconnected are verified, so the components match exhaustive verification.

There are no false positives, but stage 2 can miss a link, mostly when edits are so dense that few n-grams survive.
To avoid skew, no stage sends a hot block to a single task: it is salted into chains, and its pairs are verified within
tiles without being materialized or shuffled. This is quadratic when many lines share a passage but are not similar.
Bands and candidates are processed in passes, so peak disk usage stays proportional to the number of lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginfold.llm.columns import (
    document_key,
    let,
    named,
    restore_columns,
    stash_columns,
    drop_duplicate_rows,
)
from marginfold.llm.components import PAIR_BYTES, connected_components
from marginfold.llm.line_similarity import (
    LSH_BANDS,
    SKETCH_COLUMNS,
    max_edit_distance,
    are_similar,
    explode_lsh_bands,
    compute_ngram_hashes,
    compute_minhashes,
    mark_non_nullable,
    normalize_words,
    sketches_match,
    char_count_signature,
    passes_char_count_filter,
    max_zone_shift,
)
from marginfold.operators.joins import lookup_join
from marginfold.operators.reshape import union_all
from marginfold.runtime import (
    materialize,
    materialize_with_count,
    materialize_result,
    short_lived_shuffles,
    repartition_small_scan,
)

MIN_SIMILARITY = 0.8
# Approximate shuffle budget per line for one pass, in block members or in candidate pairs with their texts.
PASS_MEMBERS = 3
PASS_CANDIDATES = 0.5
# A block member row is about the same size as a text of this length.
ROW_OVERHEAD_CHARS = 128
# Smaller inputs get the same per-pass budget as an input with this many lines.
FEW_LINES = 1_000_000
CROWD_ROWS = 128
# Block sizes are estimated from a sample that is expected to hold this many rows of the smallest hot block.
HOT_BLOCK_SAMPLE_HITS = 8
CHAIN_ROWS = 256
TILE_ROWS = 2048
# Texts are far more expensive to compare than sketches, so their tiles are smaller.
TEXT_TILE_ROWS = 256
# Upper bound on the size of one block's row in a broadcast table.
BLOCK_BYTES = 64


def drop_duplicate_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Deduplicate lines, keeping each cluster's first occurrence by document id and then line number.

    Returns the rows with duplicate lines removed and adds ``n_removed_lines``, replacing any column of that name.
    Lines are split on ``\\n``. Lines without a letter or digit are always kept, null text stays null, and a document
    that loses all its lines is kept with empty text. Rows with the same id and text count as one document and are
    returned once. Null ids sort last, and ties between equal ids are broken by a hash of the text.
    """
    docs = drop_duplicate_rows(docs, id_column, text_column)
    keyed = stash_columns(
        docs, doc=document_key(id_column, text_column), text=named(text_column)
    )
    with short_lived_shuffles(docs.sparkSession):
        removals = materialize_result(
            docs.sparkSession,
            lambda: _find_lines_to_remove(keyed.select("doc", "text"), min_similarity),
        )
    lines = F.col("lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"),
        lambda line_no: lines[line_no],
    )
    with_removals = lookup_join(keyed, removals, ["doc"], ["doc"]).withColumn(
        "lines", F.split("text", "\n")
    )
    outputs = {
        text_column: F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    return restore_columns(with_removals, docs, outputs)


def _find_lines_to_remove(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``doc`` that contains duplicate lines, with their line numbers in ``removed``."""
    # Materialize the node ids before anything depends on them, so a task retry cannot change them.
    occurrences = materialize(
        _explode_lines(repartition_small_scan(docs)).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "zstd",
    )
    exact_flagged = _flag_duplicates(occurrences, ["digest", "second_digest"])
    distinct_lines = exact_flagged.filter(~F.col("later"))
    texts = occurrences.select("node", "normal")
    roots = _cluster_candidates(
        _LSHBlocks(_minhash_lines(distinct_lines, min_similarity), min_similarity),
        texts,
        min_similarity,
    )
    fuzzy_flagged = _flag_duplicates(
        _with_root(distinct_lines.select("node", "place"), roots), ["root"]
    )
    duplicates = (
        exact_flagged.filter("later")
        .select("place")
        .union(fuzzy_flagged.filter("later").select("place"))
    )
    return duplicates.groupBy("place.doc").agg(
        F.collect_list("place.line_no").alias("removed")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``place, normal, digest, second_digest`` for each line with words. The digests hash the normalized text."""
    normalized = F.concat_ws(" ", normalize_words(F.col("line")))
    return (
        docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            F.struct("doc", "line_no").alias("place"),
            F.explode(F.array(normalized)).alias("normal"),
        )
        .filter(F.col("normal") != "")
        .withColumns(
            {
                "digest": F.xxhash64("normal"),
                "second_digest": F.xxhash64(F.lit(1), "normal"),
            }
        )
    )


def _flag_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``later`` flag that is true if another row with the same ``keys`` has a smaller ``place``."""
    groups = df.groupBy(keys).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    first_occurrences = materialize(groups.filter(F.col("size") > 1).drop("size"))
    is_duplicate = F.col("first").isNotNull() & (F.col("place") != F.col("first"))
    return lookup_join(df, first_occurrences, keys, ["node"]).withColumn(
        "later", is_duplicate
    )


def _minhash_lines(distinct_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each line's packed `compute_minhashes` output. Texts are shuffled first, being smaller than their running minima."""
    repartitioned = (
        distinct_lines.select("node", "normal")
        .withColumns(char_count_signature(F.col("normal")))
        .repartition("node")
    )
    max_shift = max_zone_shift(F.col("length"), F.col("gram_size"), min_similarity)
    return materialize(
        compute_minhashes(compute_ngram_hashes(repartitioned, min_similarity))
        .drop("minima")
        .withColumn("reach", max_shift),
        "zstd",
    )


def _with_root(df: DataFrame, roots: DataFrame, salt_column: str = "node") -> DataFrame:
    joined = lookup_join(
        df, roots, ["node"], [salt_column], lookup_bytes=roots.count() * PAIR_BYTES
    )
    return joined.withColumn("root", F.coalesce("root", "node"))


class _LSHBlocks:
    """Generates candidate pairs from the LSH blocks, a few bands per pass. Only the candidates are materialized.

    Hot blocks are detected by sampling. The estimate affects how a block is paired, but never the result.
    """

    def __init__(self, hashed: DataFrame, min_similarity: float):
        self.hashed = hashed
        self.possible = _passes_prefilters(min_similarity)
        self.n_lines = hashed.count()
        self.pass_lines = max(self.n_lines, FEW_LINES)
        stride = math.ceil(CROWD_ROWS / HOT_BLOCK_SAMPLE_HITS)
        sampled_members = explode_lsh_bands(
            hashed.filter(F.pmod(F.xxhash64("node"), stride) == 0),
            range(len(LSH_BANDS)),
        )
        size_estimates = (F.count("*") * stride).alias("size"), (
            F.sum("length") * stride
        ).alias("n_chars")
        hot_blocks = materialize(
            sampled_members.groupBy("block")
            .agg(*size_estimates)
            .filter(F.col("size") > CROWD_ROWS)
        )
        self.crowds = hot_blocks.drop("n_chars")
        totals = hot_blocks.selectExpr(
            "count(*)", "coalesce(sum(size), 0)", "coalesce(sum(n_chars), 0)"
        )
        self.n_crowds, self.n_crowded, self.crowded_chars = totals.first()

    def outside_crowds(self) -> DataFrame:
        """Return all candidate pairs from blocks that are not hot."""
        n_members = max(1, self.n_lines * len(LSH_BANDS))
        return union_all(
            self._in_passes(
                partial(self._candidates, _self_join_blocks), False, n_members
            )
        )

    def neighbours_in_crowds(self) -> list[DataFrame]:
        """Return the candidate pairs among adjacent members of hot blocks."""
        return self._in_passes(
            partial(self._candidates, _chain_hot_blocks), True, self.n_crowded
        )

    def in_crowds(
        self, find_links: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Apply ``find_links`` to hot block members, budgeting for three shuffles of the members and two of their texts."""
        return self._in_passes(
            find_links,
            True,
            max(3 * self.n_crowded, 2 * self.crowded_chars // ROW_OVERHEAD_CHARS),
        )

    def _candidates(
        self, generate_pairs: Callable[[DataFrame], DataFrame], members: DataFrame
    ) -> DataFrame:
        return _distinct_edges(generate_pairs(members).filter(self.possible))

    def _in_passes(
        self,
        find_edges: Callable[[DataFrame], DataFrame],
        is_hot: bool,
        n_shuffled: int,
    ) -> list[DataFrame]:
        n_passes = min(
            len(LSH_BANDS), math.ceil(n_shuffled / (PASS_MEMBERS * self.pass_lines))
        )

        def run_pass(first_band: int) -> DataFrame:
            members = explode_lsh_bands(
                self.hashed, range(first_band, len(LSH_BANDS), n_passes)
            )
            with_size = lookup_join(
                members,
                self.crowds,
                ["block"],
                ["node"],
                lookup_bytes=self.n_crowds * BLOCK_BYTES,
            )
            return find_edges(
                with_size.filter("size IS NOT NULL")
                if is_hot
                else with_size.filter("size IS NULL")
            )

        return [
            materialize_result(self.hashed.sparkSession, partial(run_pass, first_band))
            for first_band in range(n_passes)
        ]


def _passes_prefilters(min_similarity: float) -> Column:
    """Return whether the members ``one, other`` pass the length, character count and sketch prefilters."""
    lengths = F.col("one.length"), F.col("other.length")
    max_edits = max_edit_distance(*lengths, min_similarity)
    passes_length_filter = F.abs(lengths[0] - lengths[1]) <= max_edits
    return (
        passes_length_filter
        & passes_char_count_filter("one", "other", max_edits)
        & sketches_match("one", "other")
    )


def _distinct_edges(pairs: DataFrame, column: str = "node") -> DataFrame:
    """Return the distinct ``high, low`` edges between the ``column`` values of the members ``one, other``."""
    endpoints = F.col(f"one.{column}"), F.col(f"other.{column}")
    return pairs.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).distinct()


def _cluster_candidates(
    blocks: _LSHBlocks, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the `connected_components` of the candidate pairs that are similar in ``texts`` (``node, normal``)."""
    spark = texts.sparkSession

    def verify_and_cluster(
        unverified: list[DataFrame], *known_links: DataFrame
    ) -> DataFrame:
        candidates, n_candidates = materialize_with_count(
            union_all(unverified).distinct()
        )
        n_passes = max(
            1, math.ceil(n_candidates / (PASS_CANDIDATES * blocks.pass_lines))
        )
        batches = (
            candidates.filter(F.pmod(F.xxhash64("high"), n_passes) == pass_no)
            for pass_no in range(n_passes)
        )
        links = [
            materialize_result(spark, partial(_verified, batch, texts, min_similarity))
            for batch in batches
        ]
        return connected_components(union_all([*links, *known_links]))

    small_block_candidates = blocks.outside_crowds()
    seed_candidates = [
        small_block_candidates.groupBy("high").agg(F.min("low").alias("low")),
        *blocks.neighbours_in_crowds(),
    ]
    roots = materialize_result(spark, partial(verify_and_cluster, seed_candidates))
    cross_group_links = blocks.in_crowds(
        lambda members: _find_cross_group_links(
            _with_root(members, roots), texts, min_similarity
        )
    )
    return verify_and_cluster(
        [_filter_unconnected(small_block_candidates, roots)],
        *cross_group_links,
        roots.toDF("high", "low"),
    )


def _filter_unconnected(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the candidate pairs whose endpoints have different roots."""
    with_high_root = _with_root(candidates.toDF("node", "low"), roots, "low")
    with_both_roots = _with_root(
        with_high_root.selectExpr("node AS high", "low AS node", "root AS high_root"),
        roots,
        "high",
    )
    return with_both_roots.filter("root != high_root").selectExpr("high", "node AS low")


def _verified(
    candidates: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the candidate pairs whose texts are similar."""
    candidate_nodes = materialize(
        candidates.select(F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .count()
    )
    candidate_texts = (
        lookup_join(texts, candidate_nodes, ["node"], ["node"])
        .filter(F.col("count").isNotNull())
        .drop("count")
    )
    return (
        candidates.join(candidate_texts.toDF("high", "high_text").hint("merge"), "high")
        .join(candidate_texts.toDF("low", "low_text").hint("merge"), "low")
        .filter(are_similar(F.col("high_text"), F.col("low_text"), min_similarity))
        .select("high", "low")
    )


def _self_join_blocks(members: DataFrame) -> DataFrame:
    """Return every pair of members ``one, other`` within a block. Both sides of the join reuse the same shuffle."""
    join_condition = (F.col("one.block") == F.col("other.block")) & (
        F.col("one.node") < F.col("other.node")
    )
    return members.alias("one").join(
        members.alias("other").hint("merge"), join_condition
    )


def _chain_hot_blocks(members: DataFrame) -> DataFrame:
    """Pair adjacent block members as structs ``one, other``, salting blocks of very large ``size`` into several chains."""
    salt = F.pmod(F.xxhash64("node", "block"), F.ceil(F.col("size") / CHAIN_ROWS))
    window = Window.partitionBy("block", salt).orderBy(
        *SKETCH_COLUMNS, "length", "node"
    )
    line = F.struct(*members.drop("block", "size").columns)
    return members.select(line.alias("one"), F.lag(line).over(window).alias("other"))


def _find_cross_group_links(
    members: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``high, low`` edges between the roots of groups that have a similar candidate pair in a block.

    Texts are joined only to members that have a candidate. Each pair is verified in just one of its shared blocks.
    """
    is_candidate = _passes_prefilters(min_similarity)
    line_keys = ["node", "gram_size"]

    def find_candidate_members() -> DataFrame:
        left, right, join_condition = _build_cross_group_tiles(
            mark_non_nullable(materialize(members)), TILE_ROWS
        )
        sides = (left, right), (right, left)
        matched = (
            side.join(
                other_side.hint("merge"), join_condition & is_candidate, "left_semi"
            )
            for side, other_side in sides
        )
        return union_all(side.select(members.columns) for side in matched).distinct()

    candidate_members = materialize_result(members.sparkSession, find_candidate_members)
    blocks_per_line = materialize(
        candidate_members.groupBy(line_keys).agg(
            F.sort_array(F.collect_list("block")).alias("blocks")
        )
    )
    line_details = materialize(blocks_per_line.join(texts, "node"))
    pairs = _join_cross_group_pairs(
        candidate_members.join(line_details.hint("merge"), line_keys), TEXT_TILE_ROWS
    )
    is_similar = are_similar(F.col("one.normal"), F.col("other.normal"), min_similarity)
    shared_blocks = F.array_intersect("one.blocks", "other.blocks")
    pair_hash = F.expr("hash(one.node ^ other.node)")
    is_linked = let(
        shared_blocks,
        lambda blocks: (blocks[F.pmod(pair_hash, F.size(blocks))] == F.col("one.block"))
        & is_similar,
    )
    return _distinct_edges(pairs.filter(is_candidate & is_linked), "root")


def _join_cross_group_pairs(
    members: DataFrame, tile_rows: int | None = None
) -> DataFrame:
    """Return the pairs of members ``one, other`` that share a block but belong to different groups."""
    left, right, join_condition = _build_cross_group_tiles(
        members, tile_rows or TILE_ROWS
    )
    return left.join(right.hint("merge"), join_condition)


def _build_cross_group_tiles(
    members: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the join sides ``one, other`` and the condition that pair members of different groups in a block.

    Both sides of a block are hashed into buckets of about ``tile_rows`` rows, and each pair of buckets (a tile) has
    its own join key. A block's largest group is never scanned against itself.
    """
    block_stats = (
        members.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("n_across"),
            F.ceil(F.sum("count") / tile_rows).alias("n_down"),
        )
    )
    multi_group_blocks = materialize(block_stats.filter(F.col("n_across") > 0))
    members = lookup_join(members, multi_group_blocks, ["block"], ["node"]).filter(
        F.col("largest").isNotNull()
    )

    def assign_tiles(
        side: DataFrame, bucket_axis: str, replicate_axis: str
    ) -> DataFrame:
        bucketed = side.withColumn(
            bucket_axis, F.pmod(F.xxhash64("node"), f"n_{bucket_axis}")
        )
        return bucketed.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)),
        )

    left = assign_tiles(
        members.filter(F.col("root") != F.col("largest")), "across", "down"
    ).alias("one")
    right = assign_tiles(members, "down", "across").alias("other")
    is_canonical_order = (F.col("other.root") == F.col("other.largest")) | (
        F.col("one.root") < F.col("other.root")
    )
    same_tile = F.expr(
        " AND ".join(
            f"one.{name} = other.{name}" for name in ("block", "across", "down")
        )
    )
    return left, right, same_tile & is_canonical_order
