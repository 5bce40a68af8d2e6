"""Deobfuscate known insults that are split by spaces or padded too heavily for the string kernel to detect."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Padding allowed between two consecutive letters of an insult.
GAP_PATTERN = r"(|[ \t]+|\S{1,2}?)"
# Shorter insults cause too many false positives on ordinary words.
MIN_LETTERS = 4
# Match insults in groups: a single regex for hundreds of them is slow, and most texts would pass its prefilter.
INSULTS_PER_GROUP = 16


class Deobfuscator:
    """Detects padded or spaced-out variants of ``insults`` at word boundaries, except those in ``allowlist``.

    Padding must use a single character throughout or have the same length in every gap, so ``lobster`` does not match
    ``loser``. Single-character insertions are left to the kernel, which weighs them against similar benign words.
    """

    def __init__(self, insults: Sequence[str], allowlist: Sequence[str] = ()) -> None:
        terms = sorted(
            (word for word in insults if len(word) >= MIN_LETTERS),
            key=len,
            reverse=True,
        )
        self.gapped = {
            word: re.compile(GAP_PATTERN.join(map(re.escape, word)), re.IGNORECASE)
            for word in terms
        }
        self.harmless = frozenset(allowlist)
        self.searches = []
        for start in range(0, len(terms), INSULTS_PER_GROUP):
            group = terms[start : start + INSULTS_PER_GROUP]
            alternation = "|".join(self.gapped[word].pattern for word in group).replace(
                "(|", "(?:|"
            )
            pattern = re.compile(
                rf"(?<![^\W_])(?:{alternation})(?![^\W_])", re.IGNORECASE
            )
            self.searches.append(
                (f"(?i)(?:^|[^a-z0-9])(?:{alternation})(?:$|[^a-z0-9])", pattern)
            )

    def spellings(self, texts: pa.Array) -> pa.Array:
        """Return the distinct obfuscated spellings found in each text, in lowercase."""
        matches = [set() for _ in range(len(texts))]
        for prefilter, pattern in self.searches:
            for i in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                matches[i] |= {
                    match.lower()
                    for match in pattern.findall(texts[i].as_py())
                    if self._insult(match)
                }
        return pa.array(map(sorted, matches), pa.list_(pa.string()))

    def undone(self, texts: pa.Array) -> pa.Array:
        """Replace each obfuscated insult with its canonical spelling. ``texts`` must not contain nulls."""
        for prefilter, pattern in self.searches:
            candidate_mask = pc.match_substring_regex(texts, prefilter)
            deobfuscated = [
                pattern.sub(lambda match: self._insult(match[0]) or match[0], text)
                for text in texts.filter(candidate_mask).to_pylist()
            ]
            texts = pc.replace_with_mask(
                texts, candidate_mask, pa.array(deobfuscated, texts.type)
            )
        return texts

    def _insult(self, spelling: str) -> str | None:
        if spelling.lower() in self.harmless or spelling.lower() in self.gapped:
            return None
        for insult, pattern in self.gapped.items():
            if match := pattern.fullmatch(spelling):
                padding = [gap.strip().lower() for gap in match.groups()]
                needs_deobfuscation = (
                    len(spelling.split()) > 1 or len(spelling) > len(insult) + 1
                )
                if needs_deobfuscation and (
                    len(set("".join(padding))) <= 1 or len(set(map(len, padding))) == 1
                ):
                    return insult
        return None
