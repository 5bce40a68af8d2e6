"""Exact byte-pair encoding of one word in linear time, by backtracking over longest matches.

Of all tokenizations of a word, merging by rank produces the only one in which every adjacent pair of tokens is
*compatible*: encoding their concatenation returns the same two tokens. The encoder therefore picks the longest token
that is compatible with the previous one, and backtracks when it reaches a dead end.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick

NO_TOKEN = -1
TABLE_PAIRS = 500_000


class MergeTable:
    """BPE merge table. Token ids are assigned in creation order: ``n_symbols`` base symbols, then one per merge.

    Words are strings in which symbol ``s`` is represented by the character ``chr(s)``.
    """

    def __init__(self, n_symbols: int, merges: Iterable[tuple[int, int]]) -> None:
        self.n_symbols = n_symbols
        self.parts = [*[(NO_TOKEN, NO_TOKEN)] * n_symbols, *merges]
        self.merged = {
            pair: token for token, pair in enumerate(self.parts) if token >= n_symbols
        }
        token_strings = [chr(symbol) for symbol in range(n_symbols)]
        # A token whose own string does not encode back to it is unreachable and must not be matched.
        reachable = set(range(n_symbols))
        for token, (left, right) in enumerate(self.parts[n_symbols:], n_symbols):
            token_strings.append(token_strings[left] + token_strings[right])
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right, before=token)
            ):
                reachable.add(token)
        self.lengths = [len(token_string) for token_string in token_strings]
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in reachable:
            self.matcher.add_word(token_strings[token], token)
        self.shorter = [
            self._longest_prefix(token_string) for token_string in token_strings
        ]
        # Base symbols always match themselves and need not be reported. Keep one, as the automaton cannot be empty.
        for symbol in range(1, n_symbols):
            self.matcher.remove_word(chr(symbol))
        self.matcher.make_automaton()
        # Pair compatibility cache, filled lazily because few of the possible pairs ever occur.
        self.pairs: dict[int, bool] = {}

    def _longest_prefix(self, token_string: str) -> int:
        prefixes = (token_string[:end] for end in range(len(token_string) - 1, 0, -1))
        return next(
            (self.matcher.get(prefix) for prefix in prefixes if prefix in self.matcher),
            NO_TOKEN,
        )

    def compatible(self, left: int, right: int, before: int) -> bool:
        """Return whether no merge with an id below ``before`` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. Each pair at the boundary must have been consumed by another
        merge before its own would apply. Ties between equal merges go to the leftmost.
        """
        merged = self.merged
        parts = self.parts
        n_symbols = self.n_symbols
        while merged.get((left, right), before) >= before:
            if left < n_symbols and right < n_symbols:
                return True
            if left > right:
                before, left = left, parts[left][1]
            else:
                before, right = right + 1, parts[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids. Each position is marked as a dead end at most once, which bounds backtracking."""
        lengths = self.lengths
        prefix_tokens = self.shorter
        pair_cache = self.pairs
        n_tokens = len(self.parts)
        word_length = len(word)
        longest_match = [*map(ord, word), NO_TOKEN]
        for end, token in self.matcher.iter(word):
            longest_match[end + 1 - lengths[token]] = token
        dead_ends = bytearray(word_length + 1)
        tokens, pos, token = [], 0, longest_match[0]
        while pos < word_length:
            if token == NO_TOKEN:
                dead_ends[pos] = True
                last_token = tokens.pop()
                pos = pos - lengths[last_token]
                token = prefix_tokens[last_token]
                continue
            is_compatible = not tokens or pair_cache.get(tokens[-1] * n_tokens + token)
            if is_compatible is None:
                is_compatible = self._enter_pair(tokens[-1], token)
            if is_compatible and not dead_ends[end := pos + lengths[token]]:
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        return tokens

    def _enter_pair(self, left: int, right: int) -> bool:
        if len(self.pairs) >= TABLE_PAIRS:
            self.pairs.clear()
        is_compatible = self.pairs[left * len(self.parts) + right] = self.compatible(
            left, right, before=len(self.parts)
        )
        return is_compatible
