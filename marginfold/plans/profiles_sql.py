"""DuckDB SQL for the exact results of `marginfold.plans.profiles`."""

from marginfold.plans.inputs_sql import (
    AMOUNTS,
    ATTRIBUTES,
    CATEGORIES,
    CLEANED_CTE,
    FEATURES,
    RAW_CTE,
    VALID_CTE,
    filled,
    is_missing,
    union,
)

_NUMERIC_COLUMNS = ("age", *AMOUNTS)
_CATEGORICAL_COLUMNS = (*CATEGORIES, "cabin", "full_name")


def _build_dataset_column_grid(columns: tuple[str, ...]) -> str:
    return f"(SELECT * FROM unnest(['labelled', 'scoring']) d(dataset), unnest({list(columns)}) c(column_name))"


STAGE_SHAPES = f"""WITH {VALID_CTE}
SELECT 'labelled' AS stage, count(*) AS n_rows, 14 AS n_columns FROM labelled_passengers
UNION ALL SELECT 'scoring', count(*), 13 FROM scoring_passengers
UNION ALL SELECT 'labelled_clean', count(*), 10 FROM valid_labelled
UNION ALL SELECT 'scoring_clean', count(*), 10 FROM valid WHERE dataset = 'scoring'
UNION ALL SELECT 'holdout', ceil(count(*) / 5)::BIGINT, 10 FROM valid_labelled
UNION ALL SELECT 'train', count(*) - ceil(count(*) / 5)::BIGINT, 10 FROM valid_labelled"""

FIRST_PASSENGERS = f"""WITH {RAW_CTE}
SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY passenger_id) <= 5"""

_STAGES = {
    "labelled": ("labelled_passengers", ("passenger_id", *ATTRIBUTES, "transported")),
    "scoring": ("scoring_passengers", ("passenger_id", *ATTRIBUTES)),
    "labelled_clean": ("fitted", FEATURES),
    "scoring_clean": ("cleaned WHERE dataset = 'scoring'", FEATURES),
}

MISSING_COUNTS = f"WITH {CLEANED_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({is_missing(column)}) AS n_missing FROM {source}"""
    for stage, (source, columns) in _STAGES.items()
    for column in columns
)

COLUMN_MODES = f"""WITH {RAW_CTE},
cells AS ({union("SELECT dataset, '{0}' AS column_name, {0}::VARCHAR AS cell FROM raw", _CATEGORICAL_COLUMNS)}),
counts AS (SELECT dataset, column_name, cell, count(*) AS n FROM cells WHERE cell IS NOT NULL GROUP BY ALL)
SELECT dataset, column_name, first(cell ORDER BY n DESC, cell) AS mode_value, coalesce(max(n), 0) AS n_rows,
       count(cell) AS n_distinct
FROM {_build_dataset_column_grid(_CATEGORICAL_COLUMNS)} LEFT JOIN counts USING (dataset, column_name) GROUP BY ALL"""

COLUMN_MEDIANS = f"""WITH {RAW_CTE},
cells AS ({union("SELECT dataset, '{0}' AS column_name, {0} AS cell FROM raw WHERE isfinite({0})", _NUMERIC_COLUMNS)})
SELECT dataset, column_name, count(cell) AS n_values, median(cell) AS median_value,
       median(cell) FILTER (cell > 0) AS median_positive
FROM {_build_dataset_column_grid(_NUMERIC_COLUMNS)} LEFT JOIN cells USING (dataset, column_name) GROUP BY ALL"""

UNSEEN_CATEGORIES = f"""WITH {VALID_CTE},
cells AS ({union("SELECT dataset, '{0}' AS column_name, {0}::VARCHAR AS category FROM valid", CATEGORIES)})
SELECT column_name, category, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM valid WHERE dataset = 'scoring') AS share
FROM cells WHERE category IS NOT NULL GROUP BY column_name, category HAVING bool_and(dataset = 'scoring')"""

_AMOUNT_VALUES_QUERY = union(
    "SELECT '{0}' AS column_name, " + filled("{0}", "0") + " AS x FROM valid_labelled",
    AMOUNTS,
)

AMOUNT_SKEWNESS = f"""WITH {VALID_CTE},
centred AS (
    SELECT *, x - avg(x) OVER same AS raw_gap, ln(1 + x) - avg(ln(1 + x)) OVER same AS log_gap
    FROM ({_AMOUNT_VALUES_QUERY}) WINDOW same AS (PARTITION BY column_name)
)
SELECT column_name, count(x) AS n_rows, count(*) FILTER (x = 0) AS n_zero,
       CASE WHEN min(x) < max(x) THEN avg(raw_gap ** 3) / avg(raw_gap ** 2) ** 1.5 END AS skew_raw,
       CASE WHEN min(x) < max(x) THEN avg(log_gap ** 3) / avg(log_gap ** 2) ** 1.5 END AS skew_log
FROM unnest({list(AMOUNTS)}) c(column_name) LEFT JOIN centred USING (column_name) GROUP BY column_name"""

_OUTCOME_VALUES_TEMPLATE = "SELECT '{0}' AS column_name, {0}::VARCHAR AS category, transported FROM labelled_passengers"

OUTCOME_SHARES = f"""
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (transported) AS n_transported,
       n_transported / n_rows AS share,
       n_transported / n_rows / nullif((SELECT avg(transported::INT) FROM labelled_passengers), 0) AS lift
FROM ({union(_OUTCOME_VALUES_TEMPLATE, (*CATEGORIES, "cabin"))})
WHERE category IS NOT NULL AND transported IS NOT NULL GROUP BY column_name, category"""
