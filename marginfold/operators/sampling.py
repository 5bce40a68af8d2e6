"""Seeded train/holdout splits and cross-validation folds.

Each row gets a seeded hash of its key. Exact per-class sizes require only the hashes at a few boundary ranks, not
a rank for every row. These cutoffs are found using small prefix histograms, and each row is assigned by comparing
its hash with them. The table is never sorted or shuffled, so class imbalance does not affect performance.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.errors import DataError
from marginfold.functions.values import evaluate_once, seeded_row_hash
from marginfold.runtime import collect_at_most

HOLDOUT_FRACTION = 0.2
N_FOLDS = 5
SEED = 42

HASH_DIGITS = 32
DIGITS_PER_PASS = 3
LISTED_DRAWS = 4096
MAX_HISTOGRAM_ROWS = 2_000_000

Histograms = dict[tuple[int, str], list[tuple[str, int]]]


class _RankSearch(NamedTuple):
    """Search state: the target is at ``rank`` among the ``size`` hashes of ``label`` that start with ``prefix``."""

    label: int
    prefix: str
    rank: int
    size: int


def compute_train_sizes(
    class_sizes: Mapping[int, int], holdout_share: float = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate training rows per class by the largest remainder method. The total holdout size is rounded up."""
    if not 0 <= holdout_share < 1:
        raise ValueError("holdout_share must be at least 0 and below 1.")
    total = sum(class_sizes.values())
    n_train = total - math.ceil(total * Fraction(str(holdout_share)))
    train_sizes = {
        label: n_train * size // total for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_train * class_sizes[label] % total), label)
    )
    for label in labels_by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def compute_fold_sizes(
    class_sizes: Mapping[int, int], n_folds: int
) -> dict[int, list[int]]:
    """Compute the row count per class and fold, assigning rows to folds round-robin in label order."""
    sizes, offset = {}, 0
    for label, size in sorted(class_sizes.items()):
        sizes[label] = [
            len(range((fold - offset) % n_folds, size, n_folds))
            for fold in range(n_folds)
        ]
        offset += size
    return sizes


def assign_stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = N_FOLDS,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` and ``fold``, both stratified by the integer ``label``. Holdout rows have a null fold.

    Fold sizes differ by at most one, overall and per class. The holdout does not depend on ``n_folds``.
    Keys should be unique: rows with the same key are assigned together, which makes the sizes inexact.
    """

    def compute_fold_boundaries(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        sizes = compute_fold_sizes(
            compute_train_sizes(class_sizes, holdout_share), n_folds
        )
        return {
            label: list(accumulate(fold_sizes)) for label, fold_sizes in sizes.items()
        }

    hashed_df = df.withColumn("_draw", evaluate_once(seeded_row_hash(keys, seed)))
    when_clauses = [
        f"WHEN label = {label} AND _draw <= '{cutoff}' THEN {fold}"
        for label, cutoffs in _find_hashes_at_ranks(
            hashed_df, compute_fold_boundaries
        ).items()
        for fold, cutoff in enumerate(cutoffs)
    ]
    fold = F.expr(f"CASE {' '.join(when_clauses)} END" if when_clauses else "int(null)")
    split_name = F.expr("if(fold IS NULL, 'holdout', 'train')")
    return (
        hashed_df.withColumn("fold", fold)
        .withColumn("split_name", split_name)
        .drop("_draw")
    )


def assign_stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` ('train' or 'holdout') with the exact per-class sizes from `compute_train_sizes`."""
    return assign_stratified_folds(df, keys, 1, holdout_share, seed).drop("fold")


def assign_hash_split(
    df: DataFrame,
    keys: Sequence[str],
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` based only on the row's key. Sizes are approximate, but a row's assignment never changes.

    Like `assign_stratified_split`, this holds out the highest hashes, so the two agree on nearly all rows.
    """
    train_cutoff = f"{int((1 - Fraction(str(holdout_share))) * (16**HASH_DIGITS - 1)):0{HASH_DIGITS}x}"
    is_train = seeded_row_hash(keys, seed) <= train_cutoff
    return df.withColumn("split_name", F.when(is_train, "train").otherwise("holdout"))


def _find_hashes_at_ranks(
    hashed_df: DataFrame,
    choose_ranks: Callable[[Mapping[int, int]], dict[int, list[int]]],
) -> dict[int, list[str]]:
    """Find each class's hashes at the 1-based ranks from ``choose_ranks``. Rank 0 maps to an empty string.

    Each pass narrows every search by a factor of 4,096, so ten million rows take two passes and a trillion take four.
    """
    histograms = _compute_prefix_histograms(hashed_df, [""], DIGITS_PER_PASS)
    class_sizes = Counter(
        {
            label: sum(n for _, n in buckets)
            for (label, _), buckets in histograms.items()
        }
    )
    if None in class_sizes:
        raise DataError("Rows without a label cannot be stratified.")
    ranks = choose_ranks(class_sizes)
    searches = {
        (label, rank): _narrow_search(
            _RankSearch(label, "", rank, class_sizes[label]), histograms
        )
        for label in ranks
        for rank in ranks[label]
        if rank > 0
    }
    n_digits = DIGITS_PER_PASS
    while searches and n_digits < HASH_DIGITS:
        can_collect = all(search.size <= LISTED_DRAWS for search in searches.values())
        n_digits = HASH_DIGITS if can_collect else n_digits + DIGITS_PER_PASS
        histograms = _compute_prefix_histograms(
            hashed_df, [search.prefix for search in searches.values()], n_digits
        )
        searches = {
            target: _narrow_search(search, histograms)
            for target, search in searches.items()
        }
    return {
        label: [searches[label, rank].prefix if rank else "" for rank in ranks[label]]
        for label in ranks
    }


def _compute_prefix_histograms(
    hashed_df: DataFrame, prefixes: Sequence[str], n_digits: int
) -> Histograms:
    """Return a sorted histogram of hash prefixes of length ``n_digits`` for each class and parent prefix."""
    parent_length = len(prefixes[0])
    candidates_df = (
        hashed_df.filter(F.substring("_draw", 1, parent_length).isin(*prefixes))
        if parent_length
        else hashed_df
    )
    counts_df = candidates_df.groupBy(
        "label", F.substring("_draw", 1, n_digits)
    ).count()
    histograms = defaultdict(list)
    for label, prefix, n in collect_at_most(
        counts_df, MAX_HISTOGRAM_ROWS, "strata; is the label a class?"
    ):
        histograms[label, prefix[:parent_length]].append((prefix, n))
    return {parent: sorted(buckets) for parent, buckets in histograms.items()}


def _narrow_search(search: _RankSearch, histograms: Histograms) -> _RankSearch:
    buckets = histograms[search.label, search.prefix]
    cumulative_counts = list(accumulate(size for _, size in buckets))
    index = bisect_left(cumulative_counts, search.rank)
    prefix, size = buckets[index]
    return _RankSearch(
        search.label, prefix, search.rank - (cumulative_counts[index] - size), size
    )
