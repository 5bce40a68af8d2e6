"""Shared CTEs and SQL fragments for the jobs' DuckDB reference queries."""

AMOUNTS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
CATEGORIES = ("home_planet", "cryo_sleep", "destination", "vip")
NUMERIC_FEATURES = (*AMOUNTS, "age_group")
FEATURES = (*NUMERIC_FEATURES, *CATEGORIES)
ATTRIBUTES = (
    "home_planet",
    "cryo_sleep",
    "cabin",
    "destination",
    "age",
    "vip",
    *AMOUNTS,
    "full_name",
)


def render_per_column(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    """Render the template for each column, with ``{0}`` as its name and ``{1}`` as its 1-based position."""
    return separator.join(
        template.format(name, position) for position, name in enumerate(columns, 1)
    )


def union(template: str, columns: tuple[str, ...]) -> str:
    return render_per_column(template, columns, "\nUNION ALL ")


def is_missing(column: str) -> str:
    return (
        f"({column} IS NULL OR isnan({column}))"
        if column in ("age", *AMOUNTS)
        else f"({column} IS NULL)"
    )


def filled(column: str, fill_value: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}) THEN {fill_value} ELSE {column} END"


def age_group(age: str) -> str:
    return f"CASE WHEN {age} <= 12 THEN 0 WHEN {age} <= 25 THEN 1 WHEN {age} <= 60 THEN 2 WHEN {age} > 60 THEN 3 END"


def build_fill_values_query(table: str) -> str:
    """Build a single-row query of ``<column>_fill`` values: the mode of each category and the median age."""
    mode_template = f"(SELECT {{0}} FROM {table} WHERE {{0}} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    median_subquery = f"(SELECT median(age) FROM {table} WHERE NOT isnan(age))"
    return f"SELECT {render_per_column(mode_template + ' AS {0}_fill', CATEGORIES)}, {median_subquery} AS age_fill"


VALID_NUMBERS_PREDICATE = f"NOT coalesce(age <= -1 OR {render_per_column('{0} <= -1 OR isinf({0})', AMOUNTS, ' OR ')}, false)"

CLEANED_COLUMNS = f"""
    {render_per_column("ln(1 + " + filled("{0}", "0") + ") AS {0}", AMOUNTS)},
    {age_group(filled("age", "age_fill"))} AS age_group,
    {render_per_column("coalesce({0}, {0}_fill) AS {0}", CATEGORIES)}"""

RAW_CTE = """raw AS (
    SELECT 'labelled' AS dataset, * FROM labelled_passengers
    UNION ALL BY NAME SELECT 'scoring' AS dataset, * FROM scoring_passengers
)"""

VALID_CTE = f"""{RAW_CTE},
valid AS (
    SELECT *, transported::INT AS label FROM raw
    WHERE {VALID_NUMBERS_PREDICATE} AND (dataset = 'scoring' OR transported IS NOT NULL)
),
valid_labelled AS (SELECT * FROM valid WHERE dataset = 'labelled')"""

CLEANED_CTE = f"""{VALID_CTE},
fills AS ({build_fill_values_query("valid_labelled")}),
cleaned AS (SELECT dataset, passenger_id, label, {CLEANED_COLUMNS} FROM valid, fills),
fitted AS (SELECT * FROM cleaned WHERE dataset = 'labelled')"""

_SCALING_TEMPLATE = """SELECT {1} AS place, '{0}' AS column_name, avg({0}) AS centre,
    CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END AS divisor, count(*) AS n_rows FROM fitted"""
_VOCABULARY_TEMPLATE = """SELECT {1} AS block, '{0}' AS column_name, {0}::VARCHAR AS category, count(*) AS n_rows
    FROM fitted GROUP BY {0}"""

SCALINGS_CTE = f"scalings AS ({union(_SCALING_TEMPLATE, NUMERIC_FEATURES)})"

ENCODING_CTE = f"""{CLEANED_CTE},
{SCALINGS_CTE},
vocabulary AS ({union(_VOCABULARY_TEMPLATE, CATEGORIES)}),
encoding AS (
    SELECT list(centre ORDER BY place) AS means, list(divisor ORDER BY place) AS scales,
           (SELECT list(column_name || '=' || category ORDER BY block, category) FROM vocabulary) AS indicators
    FROM scalings
)"""

_ROW_INDICATOR_NAMES = render_per_column("'{0}=' || {0}::VARCHAR", CATEGORIES)

Z_SCORE_TEMPLATE = "({0} - means[{1}]) / scales[{1}]"
ONE_HOT_EXPR = f"list_transform(indicators, lambda known: (known IN ({_ROW_INDICATOR_NAMES}))::INT)"
FEATURE_VECTOR_EXPR = f"[{render_per_column(Z_SCORE_TEMPLATE, NUMERIC_FEATURES)}] || {ONE_HOT_EXPR}::DOUBLE[]"

LATEST_MODEL_SUBQUERY = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"

# list_distance fails if any vector in the table contains a null, even one that belongs to an unused model.
_SUPPORT_VECTORS_SUBQUERY = "(SELECT * REPLACE (list_filter(coords, lambda x: x IS NOT NULL) AS coords) FROM support_vectors)"


def build_scoring_ctes(
    name: str, source: str, key_columns: str, models: str = LATEST_MODEL_SUBQUERY
) -> str:
    """Build CTEs scoring rows with valid numbers: ``<name>_similarities`` per support vector, ``<name>`` for margins."""
    return f"""{name}_encoded AS (
    SELECT {key_columns}, model_id, gamma, intercept, {FEATURE_VECTOR_EXPR} AS features
    FROM (
        SELECT {key_columns}, model_id, gamma, intercept, means, scales, indicators, {CLEANED_COLUMNS}
        FROM (SELECT * FROM {source} WHERE {VALID_NUMBERS_PREDICATE}), {models}
    )
),
{name}_similarities AS (
    SELECT {key_columns}, model_id, intercept, vector_id, weight,
           exp(-gamma * pow(list_distance(features, coords), 2)) AS similarity
    FROM {name}_encoded LEFT JOIN {_SUPPORT_VECTORS_SUBQUERY} USING (model_id)
),
{name} AS (
    SELECT {key_columns}, model_id, intercept + coalesce(sum(weight * similarity), 0) AS margin
    FROM {name}_similarities GROUP BY {key_columns}, model_id, intercept
)"""
