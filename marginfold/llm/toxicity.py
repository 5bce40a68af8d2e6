"""Toxicity scoring with a sentence-level support vector machine and a subsequence string kernel.

The kernel between two sentences is the sum of `marginfold.llm.string_kernel` over their distinct words. It uses a
Nystroem approximation with single words as landmarks, so a sentence's margin is the intercept plus one score per
word. Each worker caches these word scores, and a corpus is scored in a single pass with no shuffle. A document's
score is that of its most toxic sentence. Split and padded insults are first deobfuscated by `marginfold.llm.disguises`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.llm.columns import restore_columns, stash_columns, text_or_empty
from marginfold.llm.disguises import Deobfuscator
from marginfold.llm.sentences import SentenceBatch
from marginfold.llm.string_kernel import LandmarkKernel
from marginfold.llm.workers import broadcast_worker_state, limit_arrow_batch_size

MAX_CACHED_WORDS = 800_000
# Sigmoid slope that maps margins of -1 and 1 to scores of about 0.05 and 0.95.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters. All fields are JSON-serializable.

    A word's score is the dot product of ``weights`` and its kernel values against the ``landmarks``. Split or padded
    spellings of ``insults`` are treated as those words, unless they are listed in ``harmless_spellings``.
    """

    landmarks: Sequence[str]
    weights: Sequence[float]
    intercept: float
    insults: Sequence[str] = ()
    harmless_spellings: Sequence[str] = ()


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.kernel = LandmarkKernel(model.landmarks)
        self.weights = np.array(model.weights)
        self.intercept = model.intercept
        self.disguises = Deobfuscator(model.insults, model.harmless_spellings)
        self.known: dict[str, float] = {}

    def word_values(self, words: list[str]) -> np.ndarray:
        if len(self.known) >= MAX_CACHED_WORDS:
            self.known.clear()
        scores = np.array(list(map(self.known.get, words)), np.float64)
        uncached_indices = np.flatnonzero(np.isnan(scores))
        uncached_words = [words[index] for index in uncached_indices.tolist()]
        for indices, block in self.kernel.blocks(uncached_words):
            scores[uncached_indices[indices]] = block @ self.weights
        self.known.update(zip(uncached_words, scores[uncached_indices].tolist()))
        return scores

    def worst_sentences(self, texts: pa.Array) -> pa.StructArray:
        sentences = SentenceBatch.of(self.disguises.undone(texts))
        # Round away floating-point differences from summation order, which depends on the other texts in the batch.
        sentence_scores = sentences.sums(
            self.word_values(sentences.words.to_pylist())
        ).round(9)
        order = np.lexsort((-sentence_scores, sentences.text_nos))
        top_indices = order[np.diff(sentences.text_nos[order], prepend=-1) > 0]
        top_by_text = np.full(len(texts), -1)
        margins = np.full(len(texts), min(self.intercept, -1.0))
        top_by_text[sentences.text_nos[top_indices]] = top_indices
        margins[sentences.text_nos[top_indices]] = (
            sentence_scores[top_indices] + self.intercept
        )
        top_sentences = pc.binary_join(
            sentences.as_lists().take(pa.array(top_by_text, mask=top_by_text < 0)), " "
        )
        return pa.StructArray.from_arrays(
            [pa.array(margins), top_sentences], ["margin", "sentence"]
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Score every sentence and add ``score`` and ``worst_sentence``, replacing any existing columns with those names.

    The score is between 0 and 1, and 0.5 or more is classified as toxic. ``worst_sentence`` holds the normalized
    words of the highest-scoring sentence, taking the first on ties. A text that is null, empty or has no words is
    non-toxic and has a null ``worst_sentence``. Rows are scored independently, so duplicates are preserved and
    there are no constraints on other columns.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_scorer = broadcast_worker_state(docs.sparkSession, _Scorer(model))

    @F.arrow_udf("margin double, sentence string")
    def find_worst_sentences(texts: pa.Array) -> pa.Array:
        return get_scorer().worst_sentences(texts)

    score = 1 / (1 + F.exp(-SCORE_SLOPE * F.col("worst.margin")))
    scored_df = stash_columns(
        docs,
        worst=find_worst_sentences.asNondeterministic()(text_or_empty(text_column)),
    )
    return restore_columns(
        scored_df, docs, {"score": score, "worst_sentence": F.col("worst.sentence")}
    )
