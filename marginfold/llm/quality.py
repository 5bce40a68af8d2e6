"""Quality rules applied as a short-circuit cascade, ordered by rejections per unit of evaluation cost.

All rules are column expressions, so a corpus is evaluated in a single scan with no shuffle or Python worker.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginfold.llm import text_measures as measures
from marginfold.llm.columns import let, text_or_empty
from marginfold.runtime import cached

log = logging.getLogger(__name__)

SAMPLE_ROWS = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Minimum rule cost, as a fraction of a baseline scan of the sample. Smaller timings are indistinguishable from noise.
COST_FLOOR = 0.05


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` maps a non-null text column to a boolean; a null result is treated as false."""

    name: str
    rejects: Callable[[Column], Column]


def is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("long")


def _has_repeated_passages(text: Column) -> Column:
    return let(
        measures.words(text),
        lambda words: is_repetitive(
            measures.count_words_in_repeated_windows(words), F.size(words)
        ),
    )


def _has_many_symbols(text: Column) -> Column:
    """Check whether the text has more than one symbol per ten words."""
    return let(
        measures.count_chars(text, measures.SYMBOL_PATTERN),
        lambda n: (n > 0) & (10 * n > F.size(measures.words(text))),
    )


def _has_excessive_caps(text: Column) -> Column:
    """Check whether uppercase letters make up more than a third of all characters."""
    return 3 * measures.count_chars(text, r"[\p{Lu}]") > F.length(text)


def _has_few_letters(text: Column) -> Column:
    """Check whether letters and combining marks make up less than half of all characters."""
    return 2 * measures.count_chars(text, r"[\p{L}\p{M}]") < F.length(text)


def _has_repeated_lines(text: Column) -> Column:
    """Check whether duplicates of earlier lines make up more than half of the text."""

    def is_mostly_duplicates(lines: Column) -> Column:
        return 2 * measures.count_word_chars(
            F.array_distinct(lines)
        ) < measures.count_word_chars(lines)

    return let(measures.non_blank_lines(text), is_mostly_duplicates)


def _has_abnormal_word_length(text: Column) -> Column:
    """Check whether the mean word length is below 2 or above 15 characters."""
    return let(
        measures.words(text),
        lambda words: ~F.try_divide(
            measures.count_word_chars(words), F.size(words)
        ).between(2, 15),
    )


BASE_RULES = (
    QualityRule("too_short", lambda text: is_too_short(F.size(measures.words(text)))),
    QualityRule("repeated_passages", _has_repeated_passages),
)
STYLE_RULES = (
    QualityRule("many_symbols", _has_many_symbols),
    QualityRule("shouting", _has_excessive_caps),
    QualityRule("few_letters", _has_few_letters),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("odd_word_length", _has_abnormal_word_length),
)
RULES = (*BASE_RULES, *STYLE_RULES)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: each rule's runtime in seconds, and the text count for each exact set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by remaining texts rejected per second, breaking ties by lowest cost.

        Counting only the remaining texts prevents two rules that reject the same texts from both ranking high.
        """
        order, remaining_failures = [], dict(self.failures)

        def get_priority(name: str) -> tuple[float, float]:
            n_rejected = sum(
                count
                for failed_rules, count in remaining_failures.items()
                if name in failed_rules
            )
            return n_rejected / self.seconds[name], -self.seconds[name]

        while pending_rules := [name for name in self.seconds if name not in order]:
            order.append(max(pending_rules, key=get_priority))
            remaining_failures = {
                failed: count
                for failed, count in remaining_failures.items()
                if order[-1] not in failed
            }
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Time each rule and record its rejections on a uniform sample of about ``sample_rows`` untruncated texts."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    text = F.col("text")
    with cached(
        docs.select(text_or_empty(text_column).alias("text")).sample(fraction, seed=0)
    ) as sample_df:
        failed_rules = F.array_compact(
            F.array(*[F.when(rule.rejects(text), rule.name) for rule in rules])
        )
        failure_counts = (
            sample_df.select(failed_rules.alias("failed"))
            .groupBy("failed")
            .count()
            .collect()
        )
        coalesced_df = sample_df.coalesce(
            docs.sparkSession.sparkContext.defaultParallelism
        )

        def time_scan(condition: Column) -> float:
            start_time = time.perf_counter()
            coalesced_df.select(condition).write.format("noop").mode("append").save()
            return time.perf_counter() - start_time

        baseline = min(time_scan(text == "") for _ in range(2))
        costs = {
            rule.name: max(
                time_scan(rule.rejects(text)) - baseline, COST_FLOOR * baseline
            )
            for rule in rules
        }
    return RuleProfile(
        costs, {frozenset(names): count for names, count in failure_counts}
    )


def first_failed_rule(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return F.coalesce(*[F.when(rule.rejects(text), rule.name) for rule in rules])


def _build_rule_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], text_column: str, sample_rows: int
) -> Column:
    rules_by_name = {rule.name: rule for rule in rules}
    if not rules or len(rules_by_name) < len(rules):
        raise ValueError("Give at least one rule, and each a name of its own.")
    order = profile_rules(docs, rules, text_column, sample_rows).best_order()
    log.info("Quality rules run in the order %s", ", ".join(order))
    return first_failed_rule(
        text_or_empty(text_column), [rules_by_name[name] for name in order]
    )


def with_quality_flags(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first failed rule), replacing any existing columns with those names.

    The sample only determines rule order, so it never affects ``kept``, but it can affect ``rejected_by`` for a
    text that fails several rules. Each row is evaluated independently on its full text, including duplicate rows
    and rows with null ids. A null text is treated as empty and therefore too short. Empty input gives empty output.
    """
    flagged_df = docs.withColumn(
        "rejected_by", _build_rule_cascade(docs, rules, text_column, sample_rows)
    )
    return flagged_df.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `with_quality_flags` marks as ``kept``, with their columns unchanged."""
    return docs.filter(
        _build_rule_cascade(docs, rules, text_column, sample_rows).isNull()
    )
