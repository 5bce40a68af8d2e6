"""DuckDB SQL for the results of `marginfold.plans.scoring`."""

from marginfold.plans.inputs_sql import build_scoring_ctes

_LABELLED_SUBQUERY = "(SELECT * FROM labelled_passengers WHERE transported IS NOT NULL)"

MARGINS = f"""WITH {build_scoring_ctes("margins", "scoring_passengers", "passenger_id", "saved_models")}
SELECT model_id, passenger_id, margin, margin > 0 AS transported FROM margins"""

NEAREST_VECTORS = f"""WITH {build_scoring_ctes("margins", "scoring_passengers", "passenger_id")}
SELECT passenger_id, (row_number() OVER nearest)::INT AS similarity_rank, vector_id, similarity,
       weight * similarity AS contribution
FROM margins_similarities WHERE vector_id IS NOT NULL
WINDOW nearest AS (PARTITION BY passenger_id ORDER BY round(similarity, 9) DESC, vector_id)
QUALIFY similarity_rank <= 3"""

MODEL_QUALITY = f"""WITH {build_scoring_ctes("margins", _LABELLED_SUBQUERY, "passenger_id, transported", "saved_models")},
judged AS (
    SELECT model_id, (margin > 0) = transported AS correct,
           greatest(0, 1 - CASE WHEN transported THEN margin ELSE -margin END) AS hinge
    FROM margins
)
SELECT model_id, count(correct) AS n_rows, count(*) FILTER (correct) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy, avg(hinge) AS mean_hinge
FROM saved_models LEFT JOIN judged USING (model_id) GROUP BY model_id"""
