"""Byte-pair encoding (BPE) and decoding of text columns, using byte-level ``tokenizer.json`` vocabularies.

Token ids are packed into one binary value of little-endian uint32s, the format that training data loaders expect.
Encoding and decoding each take a single pass with no shuffle. Text is normalised and pre-tokenized as configured in
the file, and `marginfold.llm.merges` applies the BPE merges to each word.
"""

from __future__ import annotations

import json
import os
import re
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer, Sequence
from tokenizers.pre_tokenizers import PreTokenizer

from marginfold.llm.columns import named, restore_columns, stash_columns, text_or_empty
from marginfold.llm.merges import MergeTable
from marginfold.llm.workers import broadcast_worker_state, limit_arrow_batch_size

ID_BYTES = 4
CACHED_STRETCHES = 1_000_000
MAX_CACHED_SEGMENT_BYTES = 64

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNICODE_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}), 0x100)
)

# When spaces attach to the next word, a visible character followed by a space is always a word boundary.
SEGMENT_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~])(?= )")

# Default pre-tokenization pattern for byte-level vocabularies that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Latin, Cyrillic, common punctuation and common Han: already in NFC, and stable across Unicode versions.
PLAIN_TEXT_PATTERN = re.compile("[\x00-\u02ff\u0400-\u0482\u2010-\u2027\u4e00-\u9fa5]*")


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a ``tokenizer.json`` file needed for encoding and decoding."""

    model: dict
    special_ids: dict[str, int]
    decodes_bytes: bool
    word_pattern: str
    normalizer: Normalizer
    splitter: PreTokenizer

    @classmethod
    def load(cls, file_name: str, base_dir: str | None = None) -> Vocabulary:
        """Load a file on the driver. Relative paths resolve against ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
        tokenizer = Tokenizer.from_file(
            os.path.join(base_dir or os.environ.get("TOKENIZER_DIR", ""), file_name)
        )
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        *split_steps, byte_level_step = _get_stage_steps(config["pre_tokenizer"]) or [
            {}
        ]
        allowed_steps = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *[COLLAPSE_WHITESPACE_NORMALIZER] * len(split_steps),
        ]
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                step not in allowed_steps
                for step in _get_stage_steps(config["normalizer"])
            )
            or (byte_level_step.get("type"), byte_level_step.get("add_prefix_space"))
            != ("ByteLevel", False)
            or len(split_steps) + byte_level_step["use_regex"] != 1
            or any(
                (step.get("behavior"), step.get("invert")) != ("Removed", True)
                for step in split_steps
            )
            or any(
                step["type"] != "ByteLevel"
                for step in _get_stage_steps(config["decoder"])
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(f"{file_name} is not a plain byte-level BPE vocabulary.")
        return cls(
            model,
            special_ids={token["content"]: token["id"] for token in added_tokens},
            decodes_bytes=bool(config["decoder"]),
            word_pattern=(
                split_steps[0]["pattern"]["Regex"]
                if split_steps
                else BYTE_LEVEL_PATTERN
            ),
            normalizer=(
                Sequence([]) if tokenizer.normalizer is None else tokenizer.normalizer
            ),
            splitter=tokenizer.pre_tokenizer,
        )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


class Encoder(dict):
    """BPE encoder that acts as a bounded cache from whitespace-delimited text segments to packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = vocabulary.model
        alphabet = [
            chr(code_point)
            for code_point in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        # With an end-of-word suffix, the last byte of a word is a separate symbol whose index is offset by 256.
        suffix = model["end_of_word_suffix"]
        symbols = (
            alphabet + [char + suffix for char in alphabet] if suffix else alphabet
        )
        tokens = symbols + [left + right for left, right in model["merges"]]
        token_to_index = {token: i for i, token in enumerate(tokens)}
        merges = [
            (token_to_index[left], token_to_index[right])
            for left, right in model["merges"]
        ]
        if len(token_to_index) < len(tokens) or any(
            max(pair) >= i for i, pair in enumerate(merges, len(symbols))
        ):
            raise ValueError(
                "Each token must come from one merge of two earlier tokens."
            )
        self.table = MergeTable(len(symbols), merges)
        self.packed_ids = [struct.pack("<I", model["vocab"][token]) for token in tokens]
        self.last_byte_shift = 256 if suffix else 0
        self.specials = {
            token: struct.pack("<I", token_id)
            for token, token_id in vocabulary.special_ids.items()
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.word = regex.compile(vocabulary.word_pattern)
        self.normalizer = vocabulary.normalizer
        self.splitter = vocabulary.splitter
        self.lowers = self.normalizer.normalize_str("A") == "a"
        self.drops_spaces = not self.word.search(" \t\n\v\f\r")

    def encode(self, text: bytes) -> bytes:
        return b"".join(
            map(
                self.__getitem__,
                (
                    text.split()
                    if self.drops_spaces
                    else SEGMENT_BOUNDARY_PATTERN.split(text)
                ),
            )
        )

    def __missing__(self, segment: bytes) -> bytes:
        if len(self) >= CACHED_STRETCHES:
            self.clear()
        text = segment.decode(errors="replace")
        n_cached = len(self)
        if PLAIN_TEXT_PATTERN.fullmatch(text) and not self.special.search(text):
            words = map(
                str.encode, self.word.findall(text.lower() if self.lowers else text)
            )
            ids = b"".join(
                [
                    self.get(word) or self._remember(word, self._merged(word))
                    for word in words
                ]
            )
        else:
            ids = b"".join(
                [
                    self.specials.get(part) or self._in_any_script(part)
                    for part in self.special.split(text)
                ]
            )
        # A segment that contains a previously unseen word is too rare to be worth its own cache entry.
        return self._remember(segment, ids) if len(self) == n_cached else ids

    def _in_any_script(self, text: str) -> bytes:
        """Encode arbitrary Unicode text. Slower, but uses the same Unicode tables as the ``tokenizers`` library."""
        words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return b"".join(
            [
                self._merged(word.translate(UNICODE_TO_BYTE).encode("latin-1"))
                for word, _ in words
            ]
        )

    def _merged(self, word: bytes) -> bytes:
        tokens = self.table.encode(
            word[:-1].decode("latin-1") + chr(word[-1] + self.last_byte_shift)
        )
        return b"".join(map(self.packed_ids.__getitem__, tokens))

    def _remember(self, segment: bytes, ids: bytes) -> bytes:
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self[segment] = ids
        return ids


class Decoder:
    """BPE decoder that stores the bytes of all tokens in one buffer, with an offset table indexed by token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        vocab = vocabulary.model["vocab"]
        if vocabulary.decodes_bytes:
            self.separator = b""
            id_to_bytes = {
                i: token.translate(UNICODE_TO_BYTE).encode("latin-1")
                for token, i in vocab.items()
            }
        else:
            self.separator = b" "
            id_to_bytes = {i: token.encode() for token, i in vocab.items()}
        id_to_bytes |= {
            i: token.encode() for token, i in vocabulary.special_ids.items()
        }
        # The entry after the last id is an empty sentinel for out-of-range ids.
        entries = [
            id_to_bytes[i] + self.separator if i in id_to_bytes else b""
            for i in range(max(id_to_bytes) + 2)
        ]
        self.buffer = b"".join(entries)
        self.offsets = np.cumsum([0, *map(len, entries)], dtype=np.int64)

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode the whole batch with a single gather over the offset table, then slice it into one text per row."""
        n_entries = len(self.offsets) - 1
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.buffer)]
        ids = np.minimum(np.frombuffer(b"".join(packed), "<u4"), n_entries - 1)
        _, token_offsets, data = (
            pa.Array.from_buffers(pa.large_binary(), n_entries, buffers)
            .take(ids)
            .buffers()
        )
        bounds = np.frombuffer(token_offsets, np.int64)[
            np.cumsum([0, *map(len, packed)]) // ID_BYTES
        ].tolist()
        view = memoryview(data)
        separator_len = len(self.separator)
        return [
            str(view[a : max(a, b - separator_len)], "utf-8", "replace")
            for a, b in zip(bounds, bounds[1:])
        ]


def with_token_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add the packed token ids of each full text as ``output_column``, replacing any column with that name.

    Special tokens are not added, but those that appear literally in the text are encoded. Null or empty text
    yields no ids. Rows are encoded independently, so duplicates are preserved and other columns can be of any type.
    """
    limit_arrow_batch_size(df.sparkSession)
    get_encoder = broadcast_worker_state(df.sparkSession, Encoder(vocabulary))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(get_encoder().encode, texts.to_pylist())), pa.binary())

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and encode each text twice.
    return df.withColumn(
        output_column,
        encode.asNondeterministic()(text_or_empty(text_column).cast("binary")),
    )


def with_decoded_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each row's packed token ids into ``output_column``, replacing any column with that name.

    If the vocabulary has no decoder, the token strings are joined with spaces. Special tokens are included,
    unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and null or empty input yields an empty string.
    """
    limit_arrow_batch_size(df.sparkSession)
    get_decoder = broadcast_worker_state(df.sparkSession, Decoder(vocabulary))

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array(get_decoder().decode(packed.to_pylist()), pa.string())

    return df.withColumn(
        output_column, decode(F.coalesce(named(ids_column), F.lit(b"")))
    )


def with_round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply the equivalent of `with_token_ids` then `with_decoded_text`, with one Python worker per task, not two."""
    limit_arrow_batch_size(df.sparkSession)
    get_codec = broadcast_worker_state(
        df.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )

    @F.arrow_udf("token_ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        packed = list(map(encoder.encode, texts.to_pylist()))
        fields = [
            pa.array(packed, pa.binary()),
            pa.array(decoder.decode(packed), pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    stashed_df = stash_columns(
        df,
        both=round_trip.asNondeterministic()(text_or_empty(text_column).cast("binary")),
    )
    return restore_columns(
        stashed_df, df, {name: F.col("both")[name] for name in ("token_ids", "decoded")}
    )
