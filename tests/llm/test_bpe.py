"""Tests that the backtracking BPE encoder and the decoder match the tokenizers library exactly."""

import hashlib
import json
import os
import struct

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginfold.llm import bpe, jobs
from marginfold.llm.merges import MergeTable
from tests.helpers import to_sorted_rows
from tests.llm.helpers import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

# Synthetic edge-case texts.
TEXTS = [
    "",
    " \n\t ",
    "It's 2024; they'LL  say\n\n  'twas!",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul J̌ é Å ﬁ Привет 漢字 \U0001f600\x00\x1c\x85  x",
    "a" * 5001 + " " + "!" * 3000 + "ab" * 2000,
    " ".join(
        f"a{chr(code)}B {chr(code)}1"
        for code in (*range(0x500), *range(0x2000, 0x2030))
    ),
]


def load_reference_tokenizer(file_name: str = jobs.VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def encode_and_decode(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.fixture(scope="module", params=[jobs.VOCABULARY_FILE, "byte_bpe_50k.json"])
def check(request):
    vocabulary = bpe.Vocabulary.load(request.param)
    tokenizer = load_reference_tokenizer(request.param)
    encoder = bpe.Encoder(vocabulary)
    decoder = bpe.Decoder(vocabulary)

    def assert_matches_reference(texts):
        packed_ids = [encoder.encode(text.encode()) for text in texts]
        assert list(zip(packed_ids, decoder.decode(packed_ids))) == [
            encode_and_decode(tokenizer, text) for text in texts
        ]

    return assert_matches_reference


def test_edge_case_texts_match_reference(check):
    check(TEXTS)
    check([""])


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("abeinst '!\n", max_size=40), max_size=4))
def test_arbitrary_texts_match_reference(check, texts):
    check(texts)


def test_full_cache_does_not_affect_results(check, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_STRETCHES", 5)
    monkeypatch.setattr("marginfold.llm.merges.TABLE_PAIRS", 5)
    check([generate_text(200, 0).title(), generate_text(200, 0)])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(st.integers(0, 1)),
)
def test_backtracking_matches_rank_order_merging_for_arbitrary_merges(
    raw_pairs, symbols
):
    merges = []
    for left, right in raw_pairs:
        pair = left % (2 + len(merges)), right % (2 + len(merges))
        merges += [pair] * (pair not in merges)
    tokens = list(symbols)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [2 + rank]
    assert MergeTable(2, merges).encode("".join(map(chr, symbols))) == tokens


def test_decoder_skips_unknown_ids_and_replaces_truncated_utf8():
    decoder = bpe.Decoder(bpe.Vocabulary.load("byte_bpe_50k.json"))
    ids = [
        *load_reference_tokenizer("byte_bpe_50k.json").encode("a\U0001f600").ids[:-1],
        4_000_000_000,
    ]
    assert decoder.decode([struct.pack(f"<{len(ids)}I", *ids)]) == ["a�"]


def test_rejects_unsupported_vocabulary(tmp_path):
    definition = json.loads(load_reference_tokenizer().to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load("other.json", str(tmp_path))


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    vocabulary = bpe.Vocabulary.load(jobs.VOCABULARY_FILE)
    tokenizer = load_reference_tokenizer()
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(50_000, 0)),
        *enumerate(TEXTS[:5]),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "token_ids", "decoded"
    )
    two_step_df = bpe.with_decoded_text(
        bpe.with_token_ids(docs_df, vocabulary), vocabulary
    )
    expected = sorted(encode_and_decode(tokenizer, text) for _, text in rows)
    for result_df in (two_step_df, bpe.with_round_trip(docs_df, vocabulary)):
        actual_rows = result_df.collect()
        assert (
            sorted((bytes(row.token_ids), row.decoded) for row in actual_rows)
            == expected
        )
        assert_clashing_columns_preserved(actual_rows)
    assert bpe.with_round_trip(docs_df.where("doc_id = 99"), vocabulary).collect() == []


def test_round_trip_job_digests_match_reference(spark, small_dir):
    tokenizer = load_reference_tokenizer()
    expected = []
    for doc in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids, text = encode_and_decode(tokenizer, doc.text)
        expected.append(
            (
                doc.doc_id,
                len(ids) // 4,
                *(
                    hashlib.sha256(payload).hexdigest()
                    for payload in (ids, text.encode())
                ),
            )
        )
    assert to_sorted_rows(jobs.bpe_round_trip(spark, small_dir)) == sorted(expected)
