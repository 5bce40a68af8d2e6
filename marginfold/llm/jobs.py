"""Jobs that run each operator over a full table from an input directory, using production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginfold.llm import (
    bpe,
    embeddings,
    licenses,
    lines,
    packing,
    pii,
    quality,
    simhash,
    warc,
)
from marginfold.llm import text_measures as measures
from marginfold.llm.columns import text_or_empty
from marginfold.llm.license_templates import BASE_PHRASE_TEMPLATES, TEMPLATES
from marginfold.llm.toxicity import with_toxicity
from marginfold.llm.toxicity_training import fit_toxicity
from marginfold.runtime import new_shared_path, repartition_small_scan
from marginfold.sources.outputs import Outputs
from marginfold.sources.tables import InputTable

log = logging.getLogger(__name__)

DOCUMENTS = InputTable("documents", "doc_id bigint, text string")
LABELS = InputTable("labels", "doc_id bigint, toxic int")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint")
PAGES = InputTable("pages", "page_id bigint, url string, html string")

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SECRET_CONF_KEY = "spark.marginfold.pseudonym.secret"
INSECURE_DEFAULT_SECRET = "for trial runs only"


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return ``spark.marginfold.pseudonym.secret``, or log a warning and fall back to the insecure default."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONF_KEY
        )
    return (secret or INSECURE_DEFAULT_SECRET).encode()


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_scan(
        DOCUMENTS.read(spark, input_dir).select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the quality rules to each document and return the flags with the metrics used by the base rules.

    ``base_failed`` is true if the text has fewer than 20 words, or over 30% of its words are in repeated 8-word windows.
    ``kept`` is true only if the document passes both the base rules and the style rules.
    """
    text = text_or_empty("text")
    words = F.col("words")
    metrics = {
        "n_words": F.size(words).cast("long"),
        "word_chars": measures.count_word_chars(words),
        "n_symbols": measures.count_chars(text, measures.SYMBOL_PATTERN),
        "n_dup_lines": measures.count_duplicates(measures.non_blank_lines(text)),
        "n_repeat_words": measures.count_words_in_repeated_windows(words),
    }
    base_failed = quality.is_too_short(F.col("n_words")) | quality.is_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    return (
        quality.with_quality_flags(
            DOCUMENTS.read(spark, input_dir), quality.STYLE_RULES
        )
        .withColumn("words", measures.words(text))
        .withColumns(metrics)
        .select(
            "doc_id",
            *metrics,
            base_failed.alias("base_failed"),
            (~base_failed & F.col("kept")).alias("kept"),
        )
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    return bpe.with_round_trip(
        _read_documents(spark, input_dir), bpe.Vocabulary.load(vocabulary_file)
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and the smallest doc_id in its near-duplicate group.

    Groups are connected components of documents whose fingerprints are within a Hamming distance of 4.
    """
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, input_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pii_pseudonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, plus the PII count and spans."""
    pseudonymized = pii.pseudonymize(
        _read_documents(spark, input_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pii_spans").cast("long").alias("n_pii"), "pii_spans"
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's license labels and highest notice score, or a score of 0 if it has no notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the start positions and labels of matches
    for the three base phrases: "cc by", "general public license" and "all rights reserved".
    """

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices.label)), ",")

    notices = F.col("licenses")
    base_notices = F.filter(
        notices,
        lambda notice: notice.template.isin(
            [*map(TEMPLATES.index, BASE_PHRASE_TEMPLATES)]
        ),
    )
    return licenses.with_licenses(_read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.first_word).alias("first_word"),
        F.array_max(base_notices.first_word).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.zeroifnull(F.array_max(notices.score)).alias("score"),
    )


def _build_packed_pieces(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    encoded = bpe.with_token_ids(
        docs.select("doc_id", "text"), bpe.Vocabulary.load(vocabulary_file)
    )
    pieces = packing.split_into_pieces(encoded.drop("text"), END_OF_DOCUMENT_ID)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "token_ids")


def build_packed_sequences(
    docs: DataFrame, vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack it into 4,096-token sequences; return each piece's position, CRC-32 and ids."""
    return packing.pack_sequences(_build_packed_pieces(docs, vocabulary_file)).pieces


def build_sequence_layout(
    docs: DataFrame, vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """Like `build_packed_sequences`, but drop the token ids before packing to avoid storing or shuffling them."""
    return packing.pack_sequences(
        _build_packed_pieces(docs, vocabulary_file).drop("token_ids")
    ).pieces


def best_fit_packing(
    spark: SparkSession, input_dir: str, vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """Run `build_sequence_layout` on all documents."""
    return build_sequence_layout(_read_documents(spark, input_dir), vocabulary_file)


def embedding_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9), its group, and whether it is the representative."""
    return embeddings.find_near_duplicate_vectors(EMBEDDINGS.read(spark, input_dir))


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and removed line count."""
    return lines.drop_duplicate_lines(
        DOCUMENTS.read(spark, input_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity model and score all documents, excluding the labels of the 20% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, input_dir)
    model = fit_toxicity(docs, LABELS.read(spark, input_dir).filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and summarize each page.

    Writes the files to ``warc/`` in the output directory and their manifest to the ``archives`` table.
    """
    output_dir = output_dir or new_shared_path(spark, "archives")
    manifest = warc.write_archives(
        warc.build_page_records(PAGES.read(spark, input_dir)), f"{output_dir}/warc"
    )
    archives = Outputs(spark, output_dir)["archives"].replace(manifest)
    return warc.summarize_records(warc.read_archives(archives)).select(
        F.col("source_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_source_id").cast("long").alias("refers_to"),
    )
