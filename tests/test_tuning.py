"""Tests for cross-validation, hyperparameter search, and the jobs that use them."""

import math
import multiprocessing

import numpy as np
import pandas as pd
import pytest
from marginfold.passengers import LABELLED, SEARCH_BOUNDS, SEARCH_TRIALS
from marginfold.plans import splits, studies
from tests import exact
from tests.helpers import run_sql, write_table

pytestmark = pytest.mark.slow


def load_rows_with_folds(spark, data_dir) -> pd.DataFrame:
    raw = exact.read_labeled_rows(data_dir, "labelled_passengers")
    folds = (
        splits.stratified_folds(spark, data_dir)
        .toPandas()
        .set_index("passenger_id")
        .fold
    )
    return exact.clean_features(raw, raw).join(folds)


@pytest.fixture(scope="module")
def folded(spark, small_dir):
    return load_rows_with_folds(spark, small_dir)


def validate_and_get_best_trial(trials: pd.DataFrame, search_space) -> pd.Series:
    trials = trials.sort_values("trial_no")
    assert list(trials.trial_no) == list(range(search_space.n_trials))
    assert (
        trials.c.between(*search_space.c).all()
        and trials.gamma.between(*search_space.gamma).all()
    )
    np.testing.assert_allclose(
        trials.cv_accuracy, np.stack(trials.fold_scores).sum(axis=1) / 5
    )
    assert list(trials.index[trials.is_best]) == [trials.cv_accuracy.idxmax()]
    return trials[trials.is_best].iloc[0]


def unimodal_objective(c: float, gamma: float) -> float:
    return -math.log(c / 20) ** 2 - math.log(gamma / 0.04) ** 2


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_unfinished_studies_resume_within_their_search_space(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trial_log = run_sql(
        "SELECT DISTINCT * FROM search_trials ORDER BY trial_no", data_dir
    ).to_pandas()
    unfinished_studies = {
        study_id: trials
        for study_id, trials in trial_log.groupby("study_id")
        if len(trials) < 20
    }
    proposals = studies.propose_next_trials(spark, data_dir).collect()
    assert {row.study_id for row in proposals} == set(unfinished_studies) and {
        row.method for row in proposals
    } == {"random", "parzen"}

    narrow_study_ids = set()
    for row in proposals:
        valid_trials = unfinished_studies[row.study_id].query(
            "0 < c < inf and 0 < gamma < inf"
        )
        is_complete = [
            len(scores) == 5 and all(0 <= s <= 1 for s in scores)
            for scores in valid_trials.fold_scores.dropna()
        ]
        assert (row.trial_no, row.n_scored) == (
            len(unfinished_studies[row.study_id]),
            sum(is_complete),
        )
        if (
            len(valid_trials)
            and valid_trials.c.between(20, 200).all()
            and valid_trials.gamma.between(0.005, 0.08).all()
        ):
            narrow_study_ids.add(row.study_id)
            assert 20 <= row.c <= 200 and 0.005 <= row.gamma <= 0.08
        else:
            assert min([0.1, *valid_trials.c]) <= row.c <= max([100, *valid_trials.c])
            assert (
                min([0.001, *valid_trials.gamma])
                <= row.gamma
                <= max([1, *valid_trials.gamma])
            )
    assert tables != "medium_dir" or narrow_study_ids >= {20, 41, 62, 83}


def test_proposals_are_near_best_trials_and_within_configured_bounds(spark, tmp_path):
    trials = [
        {
            "study_id": study_id,
            "trial_no": n,
            "c": 10.0 ** (n / 2),
            "gamma": 0.5,
            "fold_scores": [0.5 + n / 100] * 5,
        }
        for study_id in range(40)
        for n in range(12)
    ]
    bounds = {"c_low": 1.0, "c_high": 1e6, "gamma_low": 0.5, "gamma_high": 0.5}
    write_table(tmp_path, SEARCH_TRIALS, trials)
    write_table(
        tmp_path,
        SEARCH_BOUNDS,
        [{"study_id": study_id, **bounds} for study_id in range(40)],
    )
    proposals = studies.propose_next_trials(spark, str(tmp_path)).toPandas()
    assert (
        set(proposals.gamma) == {0.5}
        and proposals.c.between(3e4, 1e6).all()
        and proposals.c.nunique() == 40
    )
