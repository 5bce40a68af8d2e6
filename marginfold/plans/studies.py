"""Summaries of the hyperparameter searches in ``search_trials``, and trial suggestions for resuming unfinished ones.

Duplicate rows are counted once. A trial is complete if it has five fold scores in [0, 1], and its score is their mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginfold.ml.parzen import NARROW, WIDE, SearchSpace
from marginfold.ml.proposals import suggest_next_trials
from marginfold.operators import trials
from marginfold.passengers import SEARCH_BOUNDS, SEARCH_TRIALS
from marginfold.sources import files

C_BAND_EDGES = (1.0, 10.0, 100.0)
GAMMA_BAND_EDGES = (0.01, 0.1, 1.0)


def _read_scored_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    return trials.score_trials(SEARCH_TRIALS.read(spark, input_dir))


def best_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each study's trial counts, search time and best hyperparameters (null if no trial is complete)."""
    return trials.get_best_trial_per_study(_read_scored_trials(spark, input_dir))


def search_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each complete trial's score and its study's running best score by trial number."""
    return trials.compute_search_progress(_read_scored_trials(spark, input_dir))


def search_landscape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise scores across all studies by order of magnitude of C and gamma, to help narrow the search space."""
    return trials.summarise_scores_by_band(
        _read_scored_trials(spark, input_dir), C_BAND_EDGES, GAMMA_BAND_EDGES
    )


def propose_next_trials(
    spark: SparkSession, input_dir: str, spaces: Sequence[SearchSpace] = (NARROW, WIDE)
) -> DataFrame:
    """Propose the next C and gamma for every study with fewer than 20 trials, within that study's bounds.

    Bounds come from the ``search_bounds`` table if it exists in ``input_dir``. Otherwise a study uses the narrow
    search space if that contains all its trials, and falls back to the wide one, expanded to cover its trials.
    """
    has_bounds = files.exists(spark, SEARCH_BOUNDS.path(input_dir))
    return suggest_next_trials(
        _read_scored_trials(spark, input_dir),
        spaces,
        SEARCH_BOUNDS.read(spark, input_dir) if has_bounds else None,
    )
