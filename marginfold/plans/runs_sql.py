"""DuckDB SQL for the results of `marginfold.plans.runs`."""

from marginfold.plans.inputs_sql import (
    CATEGORIES,
    CLEANED_CTE,
    render_per_column,
    union,
)
from marginfold.plans.studies_sql import BEST_TRIALS

_ENTRIES_CTE = """entries AS (
    SELECT *, actual = predicted AS correct FROM prediction_log WHERE actual IS NOT NULL AND predicted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, passenger_id ORDER BY scored_at DESC, entry_id DESC) = 1
),
classes AS (SELECT run_id, actual AS class FROM entries UNION SELECT run_id, predicted FROM entries)"""

_ACCURACY_AGGREGATES = "count(*) AS n_rows, count(*) FILTER (correct) AS n_correct, n_correct / n_rows AS accuracy"
_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

RUN_ACCURACY = f"WITH {_ENTRIES_CTE} SELECT run_id, {_ACCURACY_AGGREGATES} FROM entries GROUP BY run_id"

CONFUSION_MATRIX = f"""WITH {_ENTRIES_CTE},
grid AS (SELECT run_id, a.class AS actual, p.class AS predicted FROM classes a JOIN classes p USING (run_id))
SELECT run_id, actual, predicted, count(entry_id) AS n_rows
FROM grid LEFT JOIN entries USING (run_id, actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""WITH {_ENTRIES_CTE},
counts AS (
    SELECT run_id, class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS n_predicted, count(*) FILTER (correct AND actual = class) AS hits
    FROM classes JOIN entries USING (run_id) GROUP BY run_id, class
),
scores AS (
    SELECT *, coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM counts
)
SELECT run_id, class::VARCHAR AS report_row, {render_per_column("{0}", _METRIC_COLUMNS)}, support FROM scores
UNION ALL
SELECT run_id, 'macro avg', {render_per_column("avg({0})", _METRIC_COLUMNS)}, sum(support)::BIGINT FROM scores GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', {render_per_column("sum({0} * support) / sum(support)", _METRIC_COLUMNS)}, sum(support)::BIGINT
FROM scores GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, avg(correct::INT), count(*) FROM entries GROUP BY run_id"""

_SEGMENT_TEMPLATE = (
    "SELECT passenger_id, '{0}' AS column_name, {0}::VARCHAR AS segment FROM fitted"
)

SEGMENT_ACCURACY = f"""WITH {CLEANED_CTE}, {_ENTRIES_CTE}
SELECT run_id, column_name, segment, {_ACCURACY_AGGREGATES}
FROM entries JOIN ({union(_SEGMENT_TEMPLATE, (*CATEGORIES, "age_group"))}) USING (passenger_id)
GROUP BY run_id, column_name, segment"""

RUN_COMPARISON = f"""
SELECT run_id, model_kind, kernel, runs.c,
       CASE WHEN gamma_text = 'scale' THEN 'scale' ELSE 'fixed' END AS gamma_mode,
       CASE WHEN regexp_full_match(gamma_text, '{_DECIMAL_PATTERN}') THEN TRY_CAST(gamma_text AS DOUBLE) END AS gamma,
       accuracy AS holdout_accuracy, CASE WHEN model_kind = 'tuned' THEN best.cv_accuracy END AS cv_accuracy,
       fit_seconds
FROM model_runs runs LEFT JOIN ({RUN_ACCURACY}) USING (run_id) LEFT JOIN ({BEST_TRIALS}) best USING (study_id)"""

TUNING_GAIN = f"""WITH {_ENTRIES_CTE},
known AS (SELECT * FROM entries JOIN model_runs USING (run_id))
SELECT b.run_id AS baseline_run_id, t.run_id AS tuned_run_id, study_id,
       count(*) FILTER (b.correct AND t.correct) AS n_both_right,
       count(*) FILTER (NOT b.correct AND t.correct) AS n_mended,
       count(*) FILTER (b.correct AND NOT t.correct) AS n_broken,
       count(*) FILTER (NOT b.correct AND NOT t.correct) AS n_both_wrong,
       (n_mended - n_broken) / count(*) AS accuracy_gain
FROM known b JOIN known t USING (study_id, passenger_id)
WHERE b.model_kind = 'baseline' AND t.model_kind = 'tuned' GROUP BY b.run_id, t.run_id, study_id"""
