"""DuckDB reference queries for `marginfold.plans.features`."""

from marginfold.plans.inputs_sql import (
    AMOUNTS,
    CATEGORIES,
    CLEANED_CTE,
    ENCODING_CTE,
    NUMERIC_FEATURES,
    ONE_HOT_EXPR,
    RAW_CTE,
    FEATURE_VECTOR_EXPR,
    Z_SCORE_TEMPLATE,
    render_per_column,
    filled,
    is_missing,
    union,
)

_NUMERIC_COLUMNS = (*AMOUNTS, "age")

INVALID_VALUES = f"""WITH {RAW_CTE}
SELECT dataset, passenger_id, 'transported' AS column_name, 'no_label' AS problem
FROM raw WHERE dataset = 'labelled' AND transported IS NULL
UNION ALL {union("SELECT dataset, passenger_id, '{0}', 'too_low' FROM raw WHERE {0} <= -1", _NUMERIC_COLUMNS)}
UNION ALL {union("SELECT dataset, passenger_id, '{0}', 'infinite' FROM raw WHERE {0} = 'inf'::DOUBLE", AMOUNTS)}"""

IMPUTED_PASSENGERS = f"""WITH {CLEANED_CTE}
SELECT dataset, passenger_id, {render_per_column(filled("{0}", "0") + " AS {0}", AMOUNTS)}, {filled("age", "age_fill")} AS age,
       {render_per_column("coalesce({0}, {0}_fill) AS {0}", CATEGORIES)},
       {" + ".join(is_missing(column) + "::INT" for column in (*_NUMERIC_COLUMNS, *CATEGORIES))} AS n_filled
FROM valid, fills"""

CLEANED_PASSENGERS = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

Z_SCORES = f"""WITH {ENCODING_CTE}
SELECT dataset, passenger_id, {render_per_column(Z_SCORE_TEMPLATE + " AS {0}", NUMERIC_FEATURES)} FROM cleaned, encoding"""

INDICATORS = f"WITH {ENCODING_CTE} SELECT dataset, passenger_id, {ONE_HOT_EXPR} AS indicators FROM cleaned, encoding"

FEATURE_VECTORS = f"""WITH {ENCODING_CTE}
SELECT dataset, passenger_id, label, {FEATURE_VECTOR_EXPR} AS features FROM cleaned, encoding"""

FEATURE_LAYOUT = f"""WITH {ENCODING_CTE}
SELECT (row_number() OVER (ORDER BY place NULLS LAST, block, category) - 1)::INT AS feature_no,
       column_name, category, centre, divisor, n_rows
FROM (FROM scalings UNION ALL BY NAME FROM vocabulary)"""

DEFAULT_GAMMA = f"""WITH {ENCODING_CTE},
matrix AS (SELECT {FEATURE_VECTOR_EXPR} AS features FROM fitted, encoding),
pooled AS (
    SELECT count(*) AS n_rows, max(len(features))::INT AS width,
           (SELECT var_pop(cell) FROM (SELECT unnest(features) AS cell FROM matrix)) AS cell_variance
    FROM matrix
)
SELECT *, CASE WHEN cell_variance = 0 THEN 1 ELSE 1 / (width * cell_variance) END AS gamma FROM pooled"""
