"""DuckDB SQL for the results of `marginfold.plans.studies`."""

_TRIALS_CTE = """trials AS (
    SELECT *, CASE WHEN len(fold_scores) = 5 AND len(list_filter(fold_scores, lambda x: x BETWEEN 0 AND 1)) = 5
                   THEN round(list_sum(fold_scores) / 5, 9) END AS cv_accuracy
    FROM (SELECT DISTINCT * FROM search_trials)
),
complete AS (SELECT * FROM trials WHERE cv_accuracy IS NOT NULL)"""

BEST_TRIALS = f"""WITH {_TRIALS_CTE},
totals AS (
    SELECT study_id, count(*) AS n_trials, count(cv_accuracy) AS n_complete,
           coalesce(sum(trial_seconds) FILTER (NOT isnan(trial_seconds)), 0) AS search_seconds
    FROM trials GROUP BY study_id
),
best AS (
    SELECT study_id, trial_no, c, gamma, cv_accuracy FROM complete
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY cv_accuracy DESC, trial_no) = 1
)
SELECT * FROM totals LEFT JOIN best USING (study_id)"""

RUNNING_BEST_SCORES = f"""WITH {_TRIALS_CTE},
running AS (
    SELECT study_id, trial_no, cv_accuracy,
           max(cv_accuracy) OVER (PARTITION BY study_id ORDER BY trial_no) AS best_so_far
    FROM complete
)
SELECT *, min(trial_no) OVER (PARTITION BY study_id, best_so_far) AS best_trial_no FROM running"""

SCORES_BY_REGION = f"""WITH {_TRIALS_CTE}
SELECT (c >= 1)::INT + (c >= 10)::INT + (c >= 100)::INT AS c_band,
       (gamma >= 0.01)::INT + (gamma >= 0.1)::INT + (gamma >= 1)::INT AS gamma_band,
       count(*) AS n_trials, count(DISTINCT study_id) AS n_studies, avg(cv_accuracy) AS mean_score,
       median(cv_accuracy) AS median_score, max(cv_accuracy) AS best_score
FROM complete WHERE isfinite(c) AND isfinite(gamma) GROUP BY c_band, gamma_band"""
