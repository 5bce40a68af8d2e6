"""License notice detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of every template word. Each template is then indexed by its anchors,
the words with the highest inverse document frequency (IDF), along with their positions. The second pass looks up only
those words in each document. Each posting votes for a template start position, and votes that agree form a candidate.
A candidate is accepted if it contains the template's key phrases and reaches the minimum score. Only the word counts
are shuffled.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marginfold.llm.columns import restore_columns, stash_columns, text_or_empty
from marginfold.llm.license_templates import TEMPLATES, LicenseTemplate
from marginfold.llm.workers import limit_arrow_batch_size

ANCHOR_WORDS = 6
MIN_SCORE = 0.7

NOTICE_TYPE = pa.struct(
    dict(
        first_word=pa.int64(),
        last_word=pa.int64(),
        template=pa.int32(),
        label=pa.string(),
        score=pa.float64(),
    )
)
SCAN_RESULT_TYPE = pa.struct(dict(n_words=pa.int64(), licenses=pa.list_(NOTICE_TYPE)))

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_SEPARATOR_TRANSLATION = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def _tokenize(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return text.lower().translate(_SEPARATOR_TRANSLATION).split()


def _join_padded(words: Sequence[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class _IndexedTemplate:
    """A tokenized template with its IDF weights, anchor positions and position tolerance in words (``slack``)."""

    def __init__(self, template: LicenseTemplate, idf: Mapping[bytes, float]) -> None:
        self.label = template.label
        self.words = _tokenize(template.text.encode())
        self.weights = [idf[word] for word in self.words]
        self.key_phrases = [
            _join_padded(_tokenize(phrase.encode()))
            for phrase in template.key_phrases or [template.text]
        ]
        self.slack = len(self.words) // 4 if template.key_phrases else 0
        positions_by_idf = sorted(
            range(len(self.words)),
            key=lambda pos: (-self.weights[pos], -len(self.words[pos])),
        )
        self.anchors = positions_by_idf[: ANCHOR_WORDS if template.key_phrases else 2]
        self.quorum = (
            math.ceil(len(self.anchors) / 2)
            if template.key_phrases
            else len(self.anchors)
        )

    def agreed_starts(self, votes: list[tuple[int, int]]) -> Iterator[int]:
        """Yield start positions that have votes from at least ``quorum`` distinct anchors within ``slack`` words."""
        votes = sorted(votes)
        for start in sorted({start for start, _ in votes}):
            nearby_votes = votes[
                bisect_left(votes, (start,)) : bisect_left(
                    votes, (start + self.slack + 1,)
                )
            ]
            if len({anchor for _, anchor in nearby_votes}) >= self.quorum:
                yield start

    def verify(self, words: list[bytes], start: int) -> tuple[int, int, float] | None:
        """Return a candidate's first and last word positions and its score, or None if a key phrase is missing.

        The score is the IDF-weighted fraction of template words matched in order.
        """
        offset = max(0, start - self.slack)
        window = words[offset : start + len(self.words) + 2 * self.slack]
        if not all(phrase in _join_padded(window) for phrase in self.key_phrases):
            return None
        *blocks, _ = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()
        matched_weight = math.fsum(
            weight
            for block in blocks
            for weight in self.weights[block.a : block.a + block.size]
        )
        return (
            offset + blocks[0].b,
            offset + blocks[-1].b + blocks[-1].size - 1,
            matched_weight / math.fsum(self.weights),
        )


class LicenseIndex:
    """Inverted index from each anchor word to its (template index, position) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        min_score: float = MIN_SCORE,
    ) -> None:
        self.entries = [_IndexedTemplate(template, idf) for template in templates]
        self.min_score = min_score
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_idx, entry in enumerate(self.entries):
            for anchor in entry.anchors:
                self.postings.setdefault(entry.words[anchor], []).append(
                    (template_idx, anchor)
                )

    def scan(self, words: list[bytes]) -> list[tuple[int, int, int, str, float]]:
        postings = self.postings
        if postings.keys().isdisjoint(words):
            return []
        votes_by_template = defaultdict(list)
        for pos in [pos for pos, word in enumerate(words) if word in postings]:
            for template_idx, anchor in postings[words[pos]]:
                votes_by_template[template_idx].append((pos - anchor, anchor))
        matches = []
        for template_idx, votes in votes_by_template.items():
            entry, covered_until = self.entries[template_idx], -1
            for first, last, score in filter(
                None,
                (entry.verify(words, start) for start in entry.agreed_starts(votes)),
            ):
                if score >= self.min_score and first > covered_until:
                    matches.append((first, last, template_idx, entry.label, score))
                    covered_until = last if entry.slack else first
        return sorted(matches)


def compute_license_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate], text_column: str = "text"
) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each template word across all documents."""
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = frozenset(
        word for template in templates for word in _tokenize(template.text.encode())
    )

    @F.arrow_udf("array<string>")
    def extract_template_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[*vocabulary.intersection(_tokenize(text))] for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    doc_words = docs.select(
        F.explode_outer(
            extract_template_words(text_or_empty(text_column).cast("binary"))
        ).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = docs.count()
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word.decode(), 0) + 1))
        for word in vocabulary
    }


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the columns ``n_words`` and ``licenses``, an array of all notices in the text ordered by position.

    Each notice has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index, a ``label`` and a
    ``score`` between ``min_score`` and 1. Notices from different templates may overlap. Null or empty text yields no
    notices. Duplicate rows count as separate documents and each gets a result. Other columns may have any type.
    """
    index = LicenseIndex(
        templates, compute_license_word_idf(docs, templates, text_column), min_score
    )

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (len(words), index.scan(words))
                for words in map(_tokenize, texts.to_pylist())
            ],
            SCAN_RESULT_TYPE,
        )

    scanned_docs = stash_columns(
        docs,
        scanned=scan.asNondeterministic()(text_or_empty(text_column).cast("binary")),
    )
    return restore_columns(
        scanned_docs,
        docs,
        {name: F.col("scanned")[name] for name in SCAN_RESULT_TYPE.names},
    )
