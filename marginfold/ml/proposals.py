"""Proposing the next trial of many studies in one job."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginfold.functions.values import is_finite
from marginfold.ml.kernel import to_matrix
from marginfold.ml.parzen import SearchSpace, is_adaptive, propose_each

BOUND_COLUMNS = ("c_low", "c_high", "gamma_low", "gamma_high")


def suggest_next_trials(
    trials: DataFrame, spaces: Sequence[SearchSpace], bounds: DataFrame | None = None
) -> DataFrame:
    """For each study of `scored_trials` that stopped short of the budget: the trial to run next, and its `BOUNDS`.

    These are the study's row in ``bounds``, if it has one; else those of the first of ``spaces`` that holds all its
    trials; else the last space's, widened to hold them. The last space also gives the budget and the seed.

    The trial takes the lowest unused ``trial_no`` and learns from all ``n_scored`` complete trials; ``method`` says
    whether it is a 'random' draw or a 'parzen' proposal. A study with a full budget of trials is over,
    however many more it has, so no task needs to see more of a study than that.
    """
    space = spaces[-1]

    @F.arrow_udf("c double, gamma double, method string")
    def proposal(
        study_ids: pa.Array, trial_nos: pa.Array, limits: pa.Array, histories: pa.Array
    ) -> pa.Array:
        n_scored = histories.value_lengths().to_numpy()
        numbers = trial_nos.to_numpy()
        padded = np.full((len(histories), space.n_trials, 3), math.nan)
        padded[np.arange(space.n_trials) < n_scored[:, None]] = (
            histories.flatten().flatten().to_numpy().reshape(-1, 3)
        )
        points = propose_each(
            space,
            to_matrix(limits).reshape(-1, 2, 2),
            study_ids.to_numpy(),
            numbers,
            padded,
        )
        methods = np.where(is_adaptive(space, numbers, n_scored), "parzen", "random")
        return pa.StructArray.from_arrays(
            [*map(pa.array, points.T), pa.array(methods)], ["c", "gamma", "method"]
        )

    place = F.row_number().over(Window.partitionBy("study_id").orderBy("trial_no"))
    c, gamma = F.col("c"), F.col("gamma")
    usable = (c > 0) & (gamma > 0) & is_finite(c) & is_finite(gamma)
    result = F.expr("struct(trial_no, array(c, gamma, cv_accuracy) AS result)")
    studies = (
        trials.withColumn("place", place)
        .filter(F.col("place") <= space.n_trials)
        .groupBy("study_id")
        .agg(
            F.expr("count(*) AS n_trials"),
            F.expr(
                f"array_min(array_except(sequence(0, {space.n_trials}), collect_list(trial_no))) AS trial_no"
            ),
            F.sort_array(
                F.collect_list(F.when(usable & F.isnotnull("cv_accuracy"), result))
            ).result.alias("history"),
            F.array(
                *(
                    end(F.when(usable, setting))
                    for setting in (c, gamma)
                    for end in (F.min, F.max)
                )
            ).alias("tried"),
        )
        .filter(F.col("n_trials") < space.n_trials)
        .withColumn("limits", _infer_bounds(F.col("tried"), spaces))
    )
    if bounds is not None:
        given = (
            bounds.dropna(subset=BOUND_COLUMNS)
            .groupBy("study_id")
            .agg(F.max(F.array(*BOUND_COLUMNS)).alias("given"))
        )
        studies = studies.join(given, "study_id", "left").withColumn(
            "limits", F.coalesce("given", "limits")
        )
    proposed = studies.withColumn(
        "next", proposal("study_id", "trial_no", "limits", "history")
    )
    limits = [f"limits[{place}] AS {name}" for place, name in enumerate(BOUND_COLUMNS)]
    return proposed.selectExpr(
        "study_id",
        "n_trials",
        "bigint(size(history)) AS n_scored",
        "trial_no",
        "next.*",
        *limits,
    )


def _infer_bounds(tried: Column, spaces: Sequence[SearchSpace]) -> Column:
    own = [F.lit([*map(float, (*space.c, *space.gamma))]) for space in spaces]
    ends = (F.least, F.greatest) * 2
    widened = [
        F.array(*(end(limits[place], tried[place]) for place, end in enumerate(ends)))
        for limits in own
    ]
    holding = [
        F.when(tried[0].isNotNull() & (wider == limits), limits)
        for limits, wider in zip(own, widened)
    ]
    return F.coalesce(*holding, widened[-1])
