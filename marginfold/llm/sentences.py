"""Tokenize a batch of texts into sentences of normalized words, removing common obfuscations."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer sentences and words are split rather than truncated, so no text is lost.
MAX_SENTENCE_WORDS = 32
MAX_WORD_CHARS = 32

SPACED_LETTERS_PATTERN = re.compile(r"(?<!\w)(?:\w ){3,}\w(?!\w)")
LONG_WORD_PATTERN = re.compile(rf"\S{{{MAX_WORD_CHARS}}}(?=\S)")
NEEDS_NORMALIZATION_PATTERN = rf"(^|\W)(\S ){{3}}\S|\S{{{MAX_WORD_CHARS + 1}}}"


@dataclass(frozen=True)
class SentenceBatch:
    """A dictionary-encoded batch of sentences.

    ``word_nos`` holds the batch's words in order, as indices into ``words``. Sentence i starts at ``starts[i]``.
    """

    words: pa.Array
    word_nos: np.ndarray
    starts: np.ndarray
    text_nos: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> SentenceBatch:
        """Tokenize non-null texts, ending sentences at line breaks and after ``.``, ``!`` or ``?``.

        Words are lowercased and keep only letters, combining marks and digits. Runs of four or more
        space-separated single characters are merged into one word.
        """
        needs_normalization = pc.match_substring_regex(
            texts, NEEDS_NORMALIZATION_PATTERN
        )
        normalized_texts = pa.array(
            [
                _normalize_spacing(text)
                for text in texts.filter(needs_normalization).to_pylist()
            ],
            texts.type,
        )
        texts = pc.replace_with_mask(texts, needs_normalization, normalized_texts)
        token_lists = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
        encoded_tokens = token_lists.flatten().dictionary_encode()
        cleaned_tokens = pc.replace_substring_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+", ""
        )
        encoded_words = pc.if_else(
            pc.equal(cleaned_tokens, ""), None, cleaned_tokens
        ).dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        word_ids = encoded_words.indices.fill_null(-1).to_numpy()[token_ids]
        is_sentence_end = pc.match_substring_regex(
            encoded_tokens.dictionary, "[.!?]$"
        ).to_numpy(zero_copy_only=False)[token_ids]
        text_ids = pc.list_parent_indices(token_lists).to_numpy()[word_ids >= 0]
        sentence_ids = (np.cumsum(is_sentence_end) - is_sentence_end)[
            word_ids >= 0
        ] + text_ids
        positions = np.arange(len(text_ids))
        sentence_offsets = np.maximum.accumulate(
            np.where(np.diff(sentence_ids, prepend=-1) > 0, positions, 0)
        )
        starts = np.flatnonzero(
            (positions - sentence_offsets) % MAX_SENTENCE_WORDS == 0
        )
        return cls(
            encoded_words.dictionary,
            word_ids[word_ids >= 0],
            starts,
            text_ids[starts],
            len(texts),
        )

    def as_lists(self) -> pa.ListArray:
        """Return each sentence as a list of words."""
        offsets = pa.array(np.append(self.starts, len(self.word_nos)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.words.take(self.word_nos).cast(pa.string())
        )

    def by_text(self) -> pa.ListArray:
        """Return the sentences grouped by source text."""
        offsets = pa.array(
            np.searchsorted(self.text_nos, np.arange(self.n_texts + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, self.as_lists())

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum ``word_scores`` over the distinct words of each sentence."""
        sentence_ids = np.repeat(
            np.arange(len(self.starts)), np.diff(self.starts, append=len(self.word_nos))
        )
        packed_pairs = np.sort(sentence_ids << 32 | self.word_nos)
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
        return np.bincount(
            packed_pairs >> 32, word_scores[packed_pairs & 0xFFFFFFFF], len(self.starts)
        )


def _normalize_spacing(text: str) -> str:
    return LONG_WORD_PATTERN.sub(
        r"\g<0> ",
        SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text),
    )
