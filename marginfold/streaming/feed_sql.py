"""DuckDB SQL for the final tables of `marginfold.streaming.feed`."""

from marginfold.plans.inputs_sql import (
    AMOUNTS,
    ATTRIBUTES,
    CATEGORIES,
    CLEANED_COLUMNS,
    ENCODING_CTE,
    SCALINGS_CTE,
    VALID_NUMBERS_PREDICATE,
    FEATURE_VECTOR_EXPR,
    build_fill_values_query,
    is_missing,
    build_scoring_ctes,
    union,
)

VALID_EVENTS_CTE = f"usable AS (SELECT DISTINCT * FROM passenger_feed WHERE passenger_id IS NOT NULL AND {VALID_NUMBERS_PREDICATE})"

EVENT_FEATURES = f"""WITH {ENCODING_CTE}, {VALID_EVENTS_CTE}
SELECT event_id, passenger_id, {FEATURE_VECTOR_EXPR} AS features
FROM (SELECT event_id, passenger_id, {CLEANED_COLUMNS} FROM usable, fills), encoding"""

CURRENT_PREDICTIONS = f"""WITH {VALID_EVENTS_CTE},
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, event_id DESC) = 1
),
{build_scoring_ctes("margins", "latest", "passenger_id, event_id")}
SELECT *, margin > 0 AS transported FROM margins"""

DAILY_MISSING_COUNTS = "WITH arrived AS (SELECT DISTINCT * FROM passenger_feed)\n" + "\nUNION ALL ".join(
    f"""SELECT coalesce(changed_at, received_at)::DATE AS event_date, '{column}' AS column_name,
        count(*) AS n_events, count(*) FILTER ({is_missing(column)}) AS n_missing,
        n_missing / n_events AS missing_share FROM arrived GROUP BY event_date"""
    for column in ATTRIBUTES
)

_AMOUNT_FILL_TEMPLATE = (
    "SELECT '{0}', count(*) FILTER (NOT isnan({0})), NULL, 0 FROM usable"
)
_CATEGORY_FILL_TEMPLATE = (
    "SELECT '{0}', count({0}), (SELECT {0}_fill::VARCHAR FROM fills), NULL FROM usable"
)

FIT_STATISTICS = f"""WITH {VALID_EVENTS_CTE},
fills AS ({build_fill_values_query("usable")}),
fitted AS (SELECT {CLEANED_COLUMNS} FROM usable, fills),
{SCALINGS_CTE},
learned AS (
    SELECT 'age_group' AS column_name, count(*) FILTER (NOT isnan(age)) AS n_present, NULL::VARCHAR AS fill_text,
           (SELECT age_fill FROM fills) AS fill_number
    FROM usable
    UNION ALL {union(_AMOUNT_FILL_TEMPLATE, AMOUNTS)}
    UNION ALL {union(_CATEGORY_FILL_TEMPLATE, CATEGORIES)}
)
SELECT learned.*, centre, divisor FROM learned LEFT JOIN scalings USING (column_name)"""
