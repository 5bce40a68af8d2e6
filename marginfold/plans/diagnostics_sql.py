"""DuckDB reference queries for `marginfold.plans.diagnostics`."""

from marginfold.plans.inputs_sql import (
    AMOUNTS,
    CATEGORIES,
    VALID_NUMBERS_PREDICATE,
    build_scoring_ctes,
    union,
)

_LABELLED_SUBQUERY = "(SELECT * FROM labelled_passengers WHERE transported IS NOT NULL)"

ROC_SUMMARY = f"""WITH {build_scoring_ctes("margins", _LABELLED_SUBQUERY, "passenger_id, transported", "saved_models")},
rounded AS (SELECT model_id, transported, round(margin, 9) AS threshold FROM margins),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           sum(if(transported, 1, -1)) OVER falling + count_if(NOT transported) OVER (PARTITION BY model_id) AS n_right
    FROM rounded
    WINDOW rising AS (PARTITION BY model_id ORDER BY threshold),
           falling AS (PARTITION BY model_id ORDER BY threshold DESC)
)
SELECT model_id, count(*) FILTER (transported) AS n_positive, count(*) FILTER (NOT transported) AS n_negative,
       (sum(middle_rank) FILTER (transported) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc,
       first(threshold ORDER BY n_right DESC, threshold DESC) AS best_threshold,
       max(n_right) / count(*) AS best_accuracy
FROM saved_models LEFT JOIN ranked USING (model_id) GROUP BY model_id"""

_NUMERIC_VALUES_TEMPLATE = "SELECT '{0}' AS column_name, 'number' AS kind, labelled, {0} AS number FROM valid WHERE NOT isnan({0})"
_CATEGORY_VALUES_TEMPLATE = "SELECT '{0}' AS column_name, 'category' AS kind, labelled, {0}::VARCHAR AS text FROM valid WHERE {0} NOTNULL"

FEATURE_DRIFT = f"""WITH valid AS (
    SELECT * FROM (
        SELECT *, true AS labelled FROM {_LABELLED_SUBQUERY}
        UNION ALL BY NAME SELECT *, false AS labelled FROM scoring_passengers
    ) WHERE {VALID_NUMBERS_PREDICATE}
), counted AS (
    SELECT column_name, kind, number, count(*) FILTER (labelled) AS a, count(*) FILTER (NOT labelled) AS b
    FROM (({union(_NUMERIC_VALUES_TEMPLATE, ("age", *AMOUNTS))}) UNION ALL BY NAME ({union(_CATEGORY_VALUES_TEMPLATE, CATEGORIES)}))
    GROUP BY column_name, kind, number, text
), gaps AS (
    SELECT *, abs(a / sum(a) OVER whole - b / sum(b) OVER whole) AS own,
           abs(sum(a) OVER rising / sum(a) OVER whole - sum(b) OVER rising / sum(b) OVER whole) AS so_far
    FROM counted WINDOW whole AS (PARTITION BY column_name), rising AS (PARTITION BY column_name ORDER BY number)
), kinds(column_name, kind) AS (
    {union("SELECT '{0}', 'number'", ("age", *AMOUNTS))} UNION ALL {union("SELECT '{0}', 'category'", CATEGORIES)}
)
SELECT column_name, kind, coalesce(sum(a), 0)::BIGINT AS n_labelled, coalesce(sum(b), 0)::BIGINT AS n_scoring,
       CASE WHEN least(n_labelled, n_scoring) = 0 THEN NULL WHEN kind = 'number' THEN max(so_far)
            ELSE sum(own) / 2 END AS distance
FROM kinds LEFT JOIN gaps USING (column_name, kind) GROUP BY column_name, kind"""
