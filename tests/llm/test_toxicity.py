"""Tests for the string kernel, sentence splitting and toxicity scoring. All texts and insults are synthetic."""

import json
import random
import zlib
from collections import Counter
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marginfold.llm import jobs
from marginfold.llm.sentences import SentenceBatch
from marginfold.llm.string_kernel import DECAY, MAX_GAPS, LandmarkKernel
from marginfold.llm.toxicity import ToxicityModel, with_toxicity
from marginfold.llm.toxicity_training import fit_toxicity
from marginfold.runtime import create_small_dataframe
from tests.helpers import to_sorted_rows
from tests.llm.helpers import (
    WORDS,
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)

INSULTS = ["nincompoop", "dimwit", "blockhead"]


def generate_comment(seed: int, insult: str = "", n_sentences: int = 6) -> str:
    rng = random.Random(seed)
    sentences = [rng.choices(WORDS[:400], k=8) for _ in range(n_sentences)]
    sentences[-1].insert(4, insult)
    return ". ".join(" ".join(sentence) for sentence in sentences)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in with_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_comment(n, INSULTS[n % 3] if n % 5 == 0 else ""))
        for n in range(400)
    ] + [(None, None), (400, None)]
    labels = [(n, int(n % 5 == 0)) for n in range(401)] + [(None, 1), (1, None), (5, 1)]
    return fit_toxicity(
        with_clashing_columns(
            create_documents_df(spark, docs + docs[:9]), "toxic", "id"
        ),
        create_labels_df(spark, labels),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if positions[-1] - positions[0] - 2 <= MAX_GAPS:
                weights[
                    "".join(f" {word} "[position] for position in positions)
                ] += DECAY ** (positions[-1] - positions[0])
        return weights

    def dot_product(left: str, right: str) -> float:
        right_weights = compute_subsequence_weights(right)
        return sum(
            weight * right_weights[key]
            for key, weight in compute_subsequence_weights(left).items()
        )

    landmarks = ["dimwit", "banana", "a", "größe"]
    words = ["dimxwit", "ananas", "a", "\U00020000b", "q" * 32, "größer"]
    expected = [
        [
            (dot_product(a, b) ** 2 / dot_product(a, a) / dot_product(b, b)) ** 1.5
            for b in landmarks
        ]
        for a in words
    ]
    kernel = LandmarkKernel(landmarks)
    np.testing.assert_allclose(kernel.matrix(words), expected, atol=1e-6)
    features = kernel.matrix(landmarks) @ kernel.whitening()
    np.testing.assert_allclose(
        features @ features.T, kernel.matrix(landmarks), atol=1e-5
    )


def test_sentence_splitting_keeps_and_normalizes_every_word():
    texts = [
        "One, two! D.i.m-wit?\nx",
        "",
        " ... ",
        "you d i m w i t here",
        "so f o o l",
        "ab " * 33,
        "z" * 40,
    ]
    assert SentenceBatch.of(pa.array(texts)).by_text().to_pylist() == [
        [["one", "two"], ["dimwit"], ["x"]],
        [],
        [],
        [["you", "dimwit", "here"]],
        [["so", "fool"]],
        [["ab"] * 32, ["ab"]],
        [["z" * 32, "z" * 8]],
    ]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    variants = [
        *INSULTS,
        "DIMWIT!!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dimmwit",
        "blocxkhead",
        "ninc0ompooop",
        "dimwits",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    generate_comment(1000 + n, insult)
                    for n, insult in enumerate(variants)
                ],
            )
        )
        >= 0.5
    )
    assert (
        max(score_texts(spark, model, [generate_comment(2000 + n) for n in range(200)]))
        < 0.5
    )


def test_flags_split_and_padded_insults(spark, model):
    variants = [
        "dim wit",
        "Block  Head!",
        "nin com poop",
        "dxixmxwxixt",
        "bl0ock0he0ad",
        "daibmcwdiet",
        "dxim wxxit",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    generate_comment(3000 + n, insult)
                    for n, insult in enumerate(variants)
                ],
            )
        )
        >= 0.5
    )
    benign_phrases = ["dim with", "dim. Wit", "dim light wit"]
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    generate_comment(3000 + n, phrase)
                    for n, phrase in enumerate(benign_phrases)
                ],
            )
        )
        < 0.5
    )


def test_split_spelling_seen_in_clean_training_texts_is_not_flagged(spark):
    docs = [
        (
            n,
            generate_comment(
                n, INSULTS[n % 3] if n % 5 == 0 else "block head" * (n % 5 == 1)
            ),
        )
        for n in range(400)
    ]
    fitted_model = fit_toxicity(
        create_documents_df(spark, docs),
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(400)]),
    )
    scores = score_texts(
        spark,
        fitted_model,
        [generate_comment(4000, "block head"), generate_comment(4000, "blo ckhead")],
    )
    assert [score >= 0.5 for score in scores] == [False, True]


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "you dimwit"),
        (2, "you dimwit"),
        (3, generate_comment(0, "dimwit", 9000)),
        (4, "?!"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows), "score")
    reloaded_model = ToxicityModel(**json.loads(json.dumps(asdict(model))))
    result_rows = with_toxicity(docs, reloaded_model).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in result_rows] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert (
        result_rows[0].worst_sentence is None
        and "dimwit" in result_rows[4].worst_sentence
    )
    assert_clashing_columns_preserved(result_rows)
    assert with_toxicity(docs.where("doc_id = 99"), model).collect() == []


@pytest.mark.parametrize(
    "marks, toxic", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, marks, toxic):
    constant_model = fit_toxicity(
        create_documents_df(spark, [(0, "some words")]), create_labels_df(spark, marks)
    )
    assert [
        score >= 0.5 for score in score_texts(spark, constant_model, ["anything", ""])
    ] == [toxic, False]


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{small_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert to_sorted_rows(jobs.toxicity_scores(spark, str(tmp_path))) == to_sorted_rows(
        jobs.toxicity_scores(spark, small_dir)
    )


@pytest.mark.slow
def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, large_dir):
    scored_pdf = (
        jobs.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    )
    flagged_rate = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    # 5% of the documents labeled toxic contain no insult, so the maximum achievable recall is 0.95.
    assert flagged_rate[1] > 0.92 and flagged_rate[0] < 0.02, flagged_rate
