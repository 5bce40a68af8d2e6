"""Tests for sequence packing: completeness, contiguity, efficiency and lower bounds."""

import os
import random
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginfold.llm import jobs, packing
from marginfold.runtime import create_small_dataframe
from tests.helpers import get_physical_plan, to_sorted_rows, write_table
from tests.helpers import settings as session_settings
from tests.llm.helpers import assert_clashing_columns_preserved, with_clashing_columns


def assert_contiguous(pieces: pd.DataFrame, capacity: int) -> None:
    ordered = pieces.sort_values(["sequence_id", "offset", "length"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset == end_offsets - ordered.length
    ).all() and end_offsets.max() <= capacity


def min_sequence_count(lengths: list[int], loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_sequence_count(rest, option) for option in options if option[-1] <= 20
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_lower_bound_is_valid_and_best_fit_picks_fullest_sequence(lengths):
    lengths.sort(reverse=True)
    loads = {}
    for length, sequence_id in zip(lengths, packing.best_fit_decreasing(lengths, 20)):
        assert loads.get(sequence_id, 0) == max(
            (load for load in loads.values() if load + length <= 20), default=0
        )
        loads[sequence_id] = loads.get(sequence_id, 0) + length
    assert (
        sum(lengths) / 20
        <= packing.lower_bound(np.array(lengths), 20)
        <= min_sequence_count(lengths)
        <= len(loads)
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert packing.lower_bound(np.array(lengths), 100) == bound


def test_job_splits_and_packs_tokens_matching_reference_tokenizer(
    spark, small_dir, tmp_path
):
    texts = [
        *pd.read_parquet(f"{small_dir}/documents.parquet").text,
        None,
        "",
        "a " * 4095,
        "a " * 4096,
        "b " * 13_000,
    ]
    write_table(
        tmp_path,
        jobs.DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                )
            )

    result = jobs.best_fit_packing(spark, str(tmp_path))
    assert [row[:5] for row in to_sorted_rows(result)] == expected
    pieces = result.toPandas()
    assert_contiguous(pieces, 4096)
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 4096 + 2


def test_repacking_partitions_above_lower_bound_reduces_sequence_count(spark):
    lengths = random.Random(0).choices(range(18, 75), k=3000)
    input_df = create_small_dataframe(
        spark, enumerate(lengths), "id bigint, length int"
    )
    packed = packing.pack_sequences(input_df, capacity=100, partition_pieces=40)
    pieces = packed.pieces.toPandas()
    certificates = packed.certificates.toPandas()
    assert sorted(zip(pieces.id, pieces.length)) == list(enumerate(lengths))
    assert_contiguous(pieces, 100)
    first_round = certificates.query("exchange == 0")
    later_rounds = certificates.query("exchange > 0")
    assert (
        certificates.n_sequences >= certificates.lower_bound
    ).all() and later_rounds.n_saved.sum() > 0
    assert (
        pieces.sequence_id.nunique()
        == first_round.n_sequences.sum() - later_rounds.n_saved.sum()
    )


def test_optimal_partitions_are_not_repacked(spark):
    packed = packing.pack_sequences(
        spark.range(300).selectExpr("34 AS length"), capacity=100, partition_pieces=50
    )
    assert (
        to_sorted_rows(
            packed.certificates.selectExpr("exchange", "n_sequences - lower_bound")
        )
        == [(0, 0)] * 6
    )


def test_assignments_are_broadcast_joined_without_shuffling_pieces(spark):
    pieces = spark.range(300).selectExpr(
        "34 AS length", "repeat(string(id), 100) AS payload"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed = packing.pack_sequences(pieces, capacity=100).pieces
        assert "Exchange hashpartitioning" not in get_physical_plan(
            packed
        ) and "BroadcastHashJoin" in get_physical_plan(packed)
        assert to_sorted_rows(packed.select(pieces.columns)) == to_sorted_rows(pieces)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, None),
        (1, b""),
        (2, struct.pack("<3I", 7, 8, 9)),
        (2, struct.pack("<3I", 7, 8, 9)),
    ]
    docs = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, token_ids binary"),
        "length",
        "offset",
    )
    pieces = packing.split_into_pieces(docs, end_id=1, capacity=3)
    result_rows = packing.pack_sequences(pieces, capacity=3).pieces.collect()
    assert (
        sorted(np.frombuffer(row.token_ids, "<u4").tolist() for row in result_rows)
        == [[1]] * 4 + [[7, 8, 9]] * 2
    )
    assert len({row.sequence_id for row in result_rows}) == 4
    assert_clashing_columns_preserved(result_rows)
    assert packing.pack_sequences(pieces.where("doc_id = 99")).pieces.collect() == []
    with pytest.raises(Exception, match="between 0 and 2"):
        packing.pack_sequences(pieces, capacity=2)
