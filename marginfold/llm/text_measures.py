"""Text statistics as column expressions. The input text must not be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginfold.llm.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_word_chars(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, "")).cast("long")


def count_chars(text: Column, char_class: str) -> Column:
    """Count the code points that match a regex character class, which must include its brackets."""
    return F.length(F.regexp_replace(text, f"[^{char_class[1:]}+", "")).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def count_words_in_repeated_windows(
    tokens: Column, window_size: int = WINDOW_WORDS
) -> Column:
    """Count the words covered by any repeated window of ``window_size`` words, including its first occurrence.

    Most texts have no repeated window, which a hash check detects in linear time. Windows are sorted only for the rest.
    """

    def count_repeated_words(arr: Column) -> Column:
        return (
            F.when(F.size(arr) <= window_size, 0)
            .when(count_duplicates(_window_hashes(arr, window_size)) == 0, 0)
            .otherwise(
                _count_covered_words(
                    _repeated_window_starts(arr, window_size), window_size
                )
            )
        )

    return let(tokens, count_repeated_words).cast("long")


def _window_hashes(tokens: Column, window_size: int) -> Column:
    """Hash each sliding window by recursively combining the hashes of the two half-size windows that cover it."""
    if window_size == 1:
        return tokens
    shift = window_size // 2

    def combine_hashes(hashes: Column) -> Column:
        n_windows = F.size(hashes) - shift
        return F.zip_with(
            F.slice(hashes, 1, n_windows),
            F.slice(hashes, shift + 1, n_windows),
            lambda a, b: F.xxhash64(a, b),
        )

    return let(_window_hashes(tokens, window_size - shift), combine_hashes)


def _repeated_window_starts(tokens: Column, window_size: int) -> Column:
    def build_window(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[tokens[start + offset] for offset in range(window_size)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def keep_adjacent_duplicates(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda w, i: w.phrase.isin(
                F.get(windows, i - 1).phrase, F.get(windows, i + 1).phrase
            ),
        )

    sorted_windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - window_size), build_window)
    )
    return F.sort_array(let(sorted_windows, keep_adjacent_duplicates).start)


def _count_covered_words(starts: Column, window_size: int) -> Column:
    """Return the size of the union of windows at ascending ``starts``, clipping each at the start of the next."""
    lengths = let(
        starts,
        lambda arr: F.transform(
            arr, lambda start, i: F.least(F.lit(window_size), F.get(arr, i + 1) - start)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
