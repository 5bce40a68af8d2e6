"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is permuted within its format using a secret key: a card number keeps a valid
check digit, and a date remains a date. Equal values get the same pseudonym across documents and runs, so they stay
linked without a lookup table, and a corpus is rewritten in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marginfold.llm.columns import named, restore_columns, stash_columns
from marginfold.llm.feistel import FeistelCipher
from marginfold.llm.pii_formats import PII_FORMATS, PIIFormat
from marginfold.llm.workers import limit_arrow_batch_size

# Every value of a built-in format contains a match for this pattern, so texts and lines without one can be skipped.
PII_PREFILTER_PATTERN = "[0-9@=]|A[KS]IA"

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


class Pseudonymizer:
    def __init__(
        self, secret: bytes, formats: Sequence[PIIFormat] = PII_FORMATS
    ) -> None:
        if not secret or not formats:
            raise ValueError("Give a secret and at least one format.")
        self.secret = secret
        self.telltale = (
            PII_PREFILTER_PATTERN if all(fmt in PII_FORMATS for fmt in formats) else ""
        )
        self.recoders = {fmt.kind: fmt.recode for fmt in formats}
        self.candidate = re.compile(
            "|".join(f"(?P<{fmt.kind}>{fmt.pattern})" for fmt in formats)
        )

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymized text and the ``(kind, start, end)`` span of each pseudonym in it."""
        parts = []
        spans = []
        cursor = 0
        offset_shift = 0
        line_start = 0
        for line in text.split("\n"):
            for match in (
                self.candidate.finditer(line) if re.search(self.telltale, line) else ()
            ):
                pseudonym = self.recoders[match.lastgroup](
                    match[0], FeistelCipher(self.secret, match.lastgroup)
                )
                if pseudonym is not None:
                    match_start = line_start + match.start()
                    parts += text[cursor:match_start], pseudonym
                    spans.append(
                        (
                            match.lastgroup,
                            match_start + offset_shift,
                            match_start + offset_shift + len(pseudonym),
                        )
                    )
                    cursor = line_start + match.end()
                    offset_shift = offset_shift + len(pseudonym) - len(match[0])
            line_start += len(line) + 1
        return "".join([*parts, text[cursor:]]), spans


def pseudonymize(
    docs: DataFrame,
    secret: bytes,
    text_column: str = "text",
    formats: Sequence[PIIFormat] = PII_FORMATS,
) -> DataFrame:
    """Pseudonymize the full text of each row and add ``pii_spans``, replacing any column of that name.

    Each span holds a pseudonym's ``kind`` and its ``start`` and ``end`` in the new text, as zero-based code point
    offsets. Matches that fail validation, such as 31 February or a wrong check digit, are left unchanged. Null text
    stays null and has no spans. Rows are processed independently, so duplicate rows are kept and other columns may
    hold anything. Anyone with ``secret`` can reverse the pseudonyms.
    """
    limit_arrow_batch_size(docs.sparkSession)
    pseudonymizer = Pseudonymizer(secret, formats)

    @F.arrow_udf(from_arrow_type(REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                pseudonymizer.rewrite(text) if text else (None, [])
                for text in texts.to_pylist()
            ],
            REWRITE_RESULT_TYPE,
        )

    text = named(text_column)
    prefiltered_text = F.when(text.rlike(pseudonymizer.telltale), text)
    rewritten = stash_columns(
        docs, old=text, new=rewrite.asNondeterministic()(prefiltered_text)
    )
    return restore_columns(
        rewritten,
        docs,
        {text_column: F.coalesce("new.text", "old"), "pii_spans": F.col("new.spans")},
    )
