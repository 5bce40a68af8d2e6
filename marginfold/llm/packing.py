"""Best-fit decreasing packing of documents into training sequences, with lower bounds as optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A dual feasible function
maps lengths so that any set that fits in one sequence still fits, so the mapped total gives a lower bound on the number
of sequences. A partition that meets its bound is optimal and final. The others keep their full sequences and send the
rest to an exchange round, which repartitions and repacks them. A repacking is accepted only if it uses fewer sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.llm.bpe import ID_BYTES
from marginfold.llm.columns import named, restore_columns, stash_columns
from marginfold.operators.joins import lookup_join
from marginfold.operators.reshape import union_all
from marginfold.runtime import materialize, materialize_with_count

SEQUENCE_CAPACITY = 4096
PIECES_PER_PARTITION = 50_000
MAX_EXCHANGES = 3
STAIRCASE_STEPS = 20
# Size of one placement row in a broadcast table. If the placements can be broadcast, the pieces are not shuffled.
PLACEMENT_ROW_BYTES = 96

PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, has_room boolean, "
    "partition long, n_sequences long, lower_bound long, n_saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """The ``pieces`` with their placements, and ``certificates`` with one row per packed partition.

    A certificate holds ``exchange`` (0 for the initial round), ``partition``, ``n_sequences``, ``lower_bound`` and
    ``n_saved``, the number of sequences saved relative to the partition's input.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    docs: DataFrame,
    end_id: int,
    ids_column: str = "token_ids",
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Append ``end_id`` to each row's packed ids, and split only rows longer than ``capacity`` into full-size pieces.

    Returns one row per piece, with its ids in ``ids_column``, and adds ``piece``, ``start`` and ``length``, replacing
    any columns of those names. Null or empty ids produce a single piece containing only ``end_id``.
    """
    terminated_ids = F.concat(
        F.coalesce(named(ids_column), F.lit(b"")),
        F.lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    piece_bytes = capacity * ID_BYTES
    byte_starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(piece_bytes))
    chunks = F.transform(
        byte_starts, lambda start: F.substring("ids", start, piece_bytes)
    )
    pieces = stash_columns(docs, ids=terminated_ids).select(
        "*", F.posexplode(chunks).alias("piece", "part")
    )
    outputs = {
        ids_column: F.col("part"),
        "piece": F.col("piece"),
        "start": F.col("piece").cast("long") * capacity,
        "length": (F.octet_length("part") / ID_BYTES).cast("long"),
    }
    return restore_columns(pieces, docs, outputs)


def best_fit_decreasing(descending_lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each length to the fullest sequence it fits in. A sequence's id is the index of its first piece."""
    free_spaces = []
    sequences_by_space = defaultdict(list)
    assignments = []
    for index, length in enumerate(descending_lengths):
        best_fit = bisect_left(free_spaces, length)
        if best_fit == len(free_spaces):
            space, sequence = capacity, index
        else:
            space = free_spaces[best_fit]
            sequence = sequences_by_space[space].pop()
            if not sequences_by_space[space]:
                del free_spaces[best_fit]
        if not sequences_by_space[space - length]:
            insort(free_spaces, space - length)
        sequences_by_space[space - length].append(sequence)
        assignments.append(sequence)
    return np.array(assignments, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the best lower bound from two families of dual feasible functions (Fekete and Schepers, 2001).

    The first drops lengths below a threshold and rounds up to the capacity those that leave less free space than the
    threshold; a threshold of 0 gives the plain volume bound. The second rounds lengths down with a staircase function
    of k steps. Both use exact integer arithmetic.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    n_below, volume_below = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts, counts * sizes)
    )
    low_thresholds = np.arange(capacity // 2 + 1)
    high_thresholds = capacity - low_thresholds + 1
    volumes = (
        volume_below[high_thresholds]
        - volume_below[low_thresholds]
        + capacity * (len(lengths) - n_below[high_thresholds])
    )
    bounds = [min(len(lengths), 1), -(-volumes.max() // capacity)]
    for k in range(1, STAIRCASE_STEPS + 1):
        steps, remainders = np.divmod((k + 1) * sizes, capacity)
        bounds.append(
            -(
                -counts
                @ np.where(remainders == 0, k * sizes, steps * capacity)
                // (k * capacity)
            )
        )
    return int(max(bounds))


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, keeping its existing assignment unless repacking uses fewer sequences."""
    table = table.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, old_sequences = (
        table[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    new_sequences = items[best_fit_decreasing(lengths.tolist(), capacity)]
    n_before = len(np.unique(old_sequences))
    n_after = len(np.unique(new_sequences))
    sequences = new_sequences if n_after < n_before else old_sequences
    order = np.argsort(sequences, kind="stable")
    items, lengths, sequences = items[order], lengths[order], sequences[order]
    _, first_indices, sequence_indices = np.unique(
        sequences, return_index=True, return_inverse=True
    )
    starts = np.cumsum(lengths) - lengths
    placements = {
        "item": items,
        "length": lengths,
        "sequence_id": sequences,
        "offset": starts - starts[first_indices][sequence_indices],
        "has_room": np.add.reduceat(lengths, first_indices)[sequence_indices]
        < capacity,
    }
    certificate = {
        "partition": table["partition"][0].as_py(),
        "n_sequences": len(first_indices),
        "lower_bound": lower_bound(lengths, capacity),
        "n_saved": n_before - len(first_indices),
    }
    return pa.table(
        placements
        | {
            name: np.full(len(items), value, np.int64)
            for name, value in certificate.items()
        }
    )


def pack_sequences(
    pieces: DataFrame,
    length_column: str = "length",
    capacity: int = SEQUENCE_CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` within it, replacing any columns of those names.

    Packing uses only generated row ids and lengths, about ``partition_pieces`` per task regardless of row contents, so
    null ids, ties and duplicate rows are all packed. Exchange rounds stop when every partition is certified optimal,
    when a round saves no sequences, or after ``max_exchanges``; every row is placed regardless. A null length counts
    as 0, a length outside 0 to ``capacity`` raises an error, and empty input returns no rows.
    """
    length = F.coalesce(named(length_column).cast("long"), F.lit(0))
    length_error = F.raise_error(
        F.lit(f"A piece's length must lie between 0 and {capacity}.")
    )
    validated_length = F.when(length.between(0, capacity), length).otherwise(
        length_error
    )
    # Materialize the row ids before anything depends on them, so a task retry cannot change them.
    indexed, n_pieces = materialize_with_count(
        stash_columns(
            pieces, item=F.monotonically_increasing_id(), length=validated_length
        )
    )

    def pack_partition(table: pa.Table) -> pa.Table:
        return _pack_partition(table, capacity)

    needs_repacking = F.col("has_room") & (F.col("n_sequences") > F.col("lower_bound"))
    pending = indexed.select("item", "length", F.col("item").alias("sequence_id"))
    rounds = []
    n_pending = n_pieces
    for exchange in range(max_exchanges + 1):
        partition = F.pmod(
            F.xxhash64("sequence_id", F.lit(exchange)),
            max(1, math.ceil(n_pending / partition_pieces)),
        )
        grouped = pending.withColumn("partition", partition).groupBy("partition")
        packed = materialize(
            grouped.applyInArrow(pack_partition, PLACEMENT_SCHEMA)
        ).withColumn("exchange", F.lit(exchange))
        rounds.append(packed)
        n_pending, max_saved = packed.agg(
            F.count_if(needs_repacking), F.max("n_saved")
        ).first()
        if not n_pending or not max_saved:
            break
        pending = packed.filter(needs_repacking).select("item", "length", "sequence_id")

    finalized = union_all(
        [*(round_df.filter(~needs_repacking) for round_df in rounds[:-1]), rounds[-1]]
    )
    placements = finalized.select("item", "sequence_id", "offset")
    with_placements = lookup_join(
        indexed,
        placements,
        ["item"],
        ["item"],
        lookup_bytes=n_pieces * PLACEMENT_ROW_BYTES,
    )
    certificates = union_all(rounds).select(
        "exchange", "partition", "n_sequences", "lower_bound", "n_saved"
    )
    outputs = {name: F.col(name) for name in ("sequence_id", "offset")}
    return PackingResult(
        restore_columns(with_placements, pieces, outputs), certificates.distinct()
    )
