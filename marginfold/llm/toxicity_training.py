"""Train a `ToxicityModel` on sentence labels derived from labelled texts of any length.

Every sentence in a clean text is a negative example. A toxic text may have only one toxic sentence, so it contributes
only sentences with words that occur almost exclusively in toxic texts. The landmarks are the most predictive toxic
words and the benign words most similar to them. Before each refit, the highest-scoring clean sentences are added as
hard negatives. Finally, the intercept is calibrated on whole texts, where any one sentence can cause a false positive.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.llm.columns import named, text_or_empty
from marginfold.llm.disguises import Deobfuscator
from marginfold.llm.sentences import SentenceBatch
from marginfold.llm.string_kernel import LandmarkKernel
from marginfold.llm.toxicity import SCORE_SLOPE, ToxicityModel, with_toxicity
from marginfold.llm.workers import limit_arrow_batch_size
from marginfold.ml import blas
from marginfold.runtime import materialize

MAX_COMMON_WORDS = 50_000
CONFIDENCE_Z = 3.0
# A word is toxic if the lower confidence bound on its toxic rate is at least this fraction of the way from the base rate to 1.
MIN_TOXIC_WORD_LIFT = 0.2
# Shift by at most half of the margin; the rest is needed to detect obfuscated insults.
INTERCEPT_SHIFTS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
FEATURE_BLOCK_ROWS = 1000
MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Training uses a deterministic sample of at most ``max_documents`` labelled ids, up to half per label. At most
    ``max_sentences`` sentences of each kind are drawn from it: toxic, toxic with an inserted character, clean, and
    hard negatives for each of the ``n_refits`` refits. ``c`` is the SVM penalty on margin violations.
    """

    max_documents: int = 8000
    max_sentences: int = 4000
    telling_landmarks: int = 256
    harmless_landmarks: int = 256
    n_refits: int = 2
    c: float = 1.0


@blas.single_threaded()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on the texts whose id is labelled 1 or 0 in ``labels``. Features are derived from the text only.

    Null ids and other label values are ignored. Identical texts are deduplicated and treated as toxic if any of their
    labels is toxic. Unless both classes have a text with words, the model is constant: it predicts toxic if only
    toxic texts were seen.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample_df = materialize(
        _sample_labelled_texts(
            docs, labels, id_column, text_column, label_column, settings.max_documents
        )
    )

    @F.arrow_udf("array<array<string>>")
    def split_sentences(texts: pa.Array) -> pa.Array:
        return SentenceBatch.of(texts).by_text()

    tokenized_df = materialize(
        sample_df.select("toxic", split_sentences("text").alias("sentences"))
    )
    word_counts_df = materialize(
        tokenized_df.select(
            "toxic", F.explode(F.array_distinct(F.flatten("sentences"))).alias("word")
        )
        .groupBy("word")
        .agg(F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n"))
    )
    base_rate = word_counts_df.agg(F.try_divide(F.sum("n_toxic"), F.sum("n"))).first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return ToxicityModel([], [], 1.0 if base_rate else -1.0)

    toxic_words = _select_toxic_words(
        word_counts_df, base_rate, settings.telling_landmarks
    )
    kernel = LandmarkKernel(
        [
            *toxic_words,
            *_find_hard_negative_words(
                word_counts_df, toxic_words, settings.harmless_landmarks
            ),
        ]
    )
    sentences_df = tokenized_df.select("toxic", F.explode("sentences").alias("words"))
    tagged_df = sentences_df.withColumn(
        "telling", F.get(F.filter("words", lambda word: word.isin(toxic_words)), 0)
    )
    toxic_df = materialize(
        _sample_sentences(
            tagged_df.filter("toxic AND telling IS NOT NULL"), settings.max_sentences
        )
    )
    clean_df = sentences_df.filter("NOT toxic").withColumn(
        "text", F.concat_ws(" ", "words")
    )
    positives = _compute_kernel_features(
        toxic_df.select("words").union(toxic_df.select(_augment_with_char_insertion())),
        kernel,
    )
    negatives = _compute_kernel_features(
        _sample_sentences(clean_df, settings.max_sentences), kernel
    )
    for _ in range(settings.n_refits):
        scored_df = with_toxicity(
            clean_df, _fit_svm(positives, negatives, kernel, settings.c)
        ).select("score", "words")
        hard_negatives_df = scored_df.orderBy(F.desc("score"), "words").limit(
            settings.max_sentences
        )
        negatives = np.vstack(
            [negatives, _compute_kernel_features(hard_negatives_df, kernel)]
        )
    model = _fit_svm(positives, negatives, kernel, settings.c)
    model = replace(
        model,
        insults=toxic_words,
        harmless_spellings=_find_benign_spellings(sample_df, toxic_words),
    )
    return _calibrate_intercept(model, sample_df)


def _find_benign_spellings(sample_df: DataFrame, toxic_words: list[str]) -> list[str]:
    """Find spellings that look like split or padded toxic words but occur in no more toxic texts than clean ones."""
    deobfuscator = Deobfuscator(toxic_words)

    @F.arrow_udf("array<string>")
    def extract_spellings(texts: pa.Array) -> pa.Array:
        return deobfuscator.spellings(texts)

    spellings_df = sample_df.select(
        "toxic", F.explode(extract_spellings("text")).alias("spelling")
    )
    toxic_rates_df = spellings_df.groupBy("spelling").agg(
        F.avg(F.col("toxic").cast("int")).alias("share")
    )
    return sorted(
        row.spelling for row in toxic_rates_df.filter(F.col("share") <= 0.5).collect()
    )


def _calibrate_intercept(model: ToxicityModel, sample_df: DataFrame) -> ToxicityModel:
    """Lower the intercept by the smallest value in `INTERCEPT_SHIFTS` that minimizes errors on the sampled texts."""
    thresholds = 1 / (1 + np.exp(-SCORE_SLOPE * np.array(INTERCEPT_SHIFTS)))
    error_counts = [
        F.count_if((F.col("score") >= threshold) != F.col("toxic"))
        for threshold in thresholds.tolist()
    ]
    shift = INTERCEPT_SHIFTS[
        np.argmin(tuple(with_toxicity(sample_df, model).agg(*error_counts).first()))
    ]
    return replace(model, intercept=model.intercept - shift)


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    limit: int,
) -> DataFrame:
    labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("int").alias("label")
    ).dropna()
    dfs_by_label = (
        labels.filter(F.col("label") == label).distinct() for label in (0, 1)
    )
    clean_df, toxic_df = (
        df.orderBy(F.xxhash64("id")).limit(limit // 2) for df in dfs_by_label
    )
    return (
        docs.select(
            named(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        .join(F.broadcast(clean_df.union(toxic_df)), "id")
        .groupBy("text")
        .agg((F.max("label") == 1).alias("toxic"))
    )


def _select_toxic_words(
    word_counts_df: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Select words by the Wilson lower bound on their toxic rate, relaxing the threshold when labels are scarce."""
    n = F.col("n")
    n_toxic = F.col("n_toxic")
    z = CONFIDENCE_Z
    lower_bound = (
        n_toxic + z * z / 2 - z * F.sqrt(n_toxic * (n - n_toxic) / n + z * z / 4)
    ) / (n + z * z)
    ranked = (
        word_counts_df.filter(n_toxic > 0)
        .select("word", lower_bound.alias("share"))
        .orderBy(F.desc("share"), "word")
        .take(limit)
    )
    max_bound = ranked[0].share
    threshold = min(
        base_rate + MIN_TOXIC_WORD_LIFT * (1 - base_rate),
        (base_rate + max_bound) / 2,
        max_bound,
    )
    return [word for word, bound in ranked if bound >= threshold]


def _find_hard_negative_words(
    word_counts_df: DataFrame, toxic_words: list[str], limit: int
) -> list[str]:
    """Find common words similar to toxic words. Using them as landmarks lets the model offset that similarity."""
    common_words = (
        word_counts_df.filter(~F.col("word").isin(toxic_words))
        .orderBy(F.desc("n"), "word")
        .limit(MAX_COMMON_WORDS)
        .toArrow()
    )
    words = common_words["word"].to_pylist()
    n_clean = common_words["n"].to_numpy() - common_words["n_toxic"].to_numpy()
    weighted_similarity = LandmarkKernel(toxic_words).matrix(words).sum(
        axis=1
    ) * np.log1p(n_clean)
    return [
        words[index]
        for index in np.argsort(-weighted_similarity, kind="stable")[:limit]
    ]


def _augment_with_char_insertion() -> Column:
    """Return the words with a character inserted in the middle of the toxic word, to make the model robust to it."""
    obfuscated_word = F.overlay(
        F.col("telling"),
        F.lit("_"),
        (F.length("telling") / 2 + 1).cast("int"),
        F.lit(0),
    )
    return F.array_append(F.array_remove("words", F.col("telling")), obfuscated_word)


def _sample_sentences(sentences_df: DataFrame, limit: int) -> DataFrame:
    return sentences_df.orderBy(F.xxhash64("words")).limit(limit)


def _compute_kernel_features(
    sentences_df: DataFrame, kernel: LandmarkKernel
) -> np.ndarray:
    """Return the sentence-by-landmark kernel matrix in a deterministic row order.

    The result is collected to the driver, so the number of sentences must be bounded.
    """
    n_landmarks = len(kernel.landmarks)

    @F.arrow_udf("binary")
    def compute_kernel_rows(word_lists: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(word_lists), FEATURE_BLOCK_ROWS):
            block = word_lists.slice(start, FEATURE_BLOCK_ROWS)
            words, offsets = (
                block.flatten().dictionary_encode(),
                block.offsets.to_numpy(),
            )
            word_features = kernel.matrix(words.dictionary.to_pylist())[
                words.indices.to_numpy()
            ]
            rows += [
                row.tobytes()
                for row in np.add.reduceat(word_features, offsets[:-1] - offsets[0])
            ]
        return pa.array(rows, pa.binary())

    repartitioned_df = sentences_df.select("words").repartition(
        sentences_df.sparkSession.sparkContext.defaultParallelism
    )
    rows = (
        repartitioned_df.select(compute_kernel_rows(F.array_distinct("words")))
        .toArrow()[0]
        .to_pylist()
    )
    return np.frombuffer(b"".join(sorted(rows)), np.float32).reshape(-1, n_landmarks)


def _fit_svm(
    positives: np.ndarray, negatives: np.ndarray, kernel: LandmarkKernel, c: float
) -> ToxicityModel:
    """Minimize half the squared L2 norm plus ``c`` times the squared hinge loss, by Newton's method on Nystroem features."""
    whitening = kernel.whitening().astype(np.float32)
    features = np.pad(
        np.vstack([positives, negatives]) @ whitening,
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    features[len(positives) :] *= -1
    l2_penalty = np.append(np.ones(whitening.shape[1]), 1e-6)

    def hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - features @ coef.astype(np.float32)).astype(np.float64)

    def objective(coef: np.ndarray) -> float:
        return l2_penalty @ coef**2 / 2 + c * np.sum(hinge_losses(coef) ** 2)

    coef = np.zeros(len(l2_penalty))
    for _ in range(MAX_NEWTON_STEPS):
        active_set = features[hinge_losses(coef) > 0]
        newton_coef = np.linalg.solve(
            np.diag(l2_penalty) + 2 * c * (active_set.T @ active_set),
            2 * c * active_set.sum(axis=0),
        )
        candidates = (
            coef + (newton_coef - coef) / 2**n_halvings for n_halvings in range(12)
        )
        loss_threshold = objective(coef) * (1 - 1e-6)
        next_coef = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate) < loss_threshold
            ),
            None,
        )
        if next_coef is None:
            return ToxicityModel(
                list(kernel.landmarks),
                (whitening @ coef[:-1]).tolist(),
                float(coef[-1]),
            )
        coef = next_coef
    raise ArithmeticError(
        f"The toxicity model did not converge in {MAX_NEWTON_STEPS} steps."
    )
