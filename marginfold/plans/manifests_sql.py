"""DuckDB SQL for the results of `marginfold.plans.manifests`."""

from marginfold.passengers import MANIFEST_SCHEMA

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf",
}
_NULL_VALUES = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_UNQUOTE_EXPR = (
    """CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END"""
)

_LINES_CTE = f"""split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
        list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1), lambda field: {_UNQUOTE_EXPR})
    END AS fields
    FROM manifest_lines WHERE line_text != ''
),
headers AS (SELECT file_name, fields AS header FROM split WHERE line_no = 1),
body AS (
    SELECT file_name, line_no, line_text, header,
           list_transform(fields, lambda field: CASE WHEN field NOT IN {_NULL_VALUES} THEN field END) AS fields
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no != 1
)"""

_STRING_COLUMNS = ", ".join(
    f"fields[list_position(header, '{field.header}')] AS {field.name}"
    for field in MANIFEST_SCHEMA.fields
)
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST({field.name} AS {field.type}) AS {field.name}"
    for field in MANIFEST_SCHEMA.fields
)
_TYPE_MISMATCH_PREDICATE = " OR ".join(
    f"NOT regexp_full_match({field.name}, '{_TYPE_PATTERNS[field.type]}')"
    for field in MANIFEST_SCHEMA.fields
    if field.type in _TYPE_PATTERNS
)

_VALIDATED_CTE = f"""{_LINES_CTE},
judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'quoting'
                   WHEN len(fields) != coalesce(len(header), 0) THEN 'field_count'
                   WHEN {_TYPE_MISMATCH_PREDICATE} THEN 'bad_value'
                   WHEN passenger_id IS NULL THEN 'no_id' END AS reason
    FROM (SELECT *, {_STRING_COLUMNS} FROM body)
)"""

ACCEPTED_RECORDS = f"""WITH {_VALIDATED_CTE}
SELECT file_name, line_no, list_contains(header, 'Transported') AS labelled, {_TYPED_COLUMNS}
FROM judged WHERE reason IS NULL"""

REJECTED_LINES = f"""WITH {_VALIDATED_CTE}
SELECT file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL"""

INFERRED_TYPES = f"""WITH {_LINES_CTE},
named AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers
),
cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM body WHERE len(fields) = len(header)
)
SELECT file_name, column_no, column_name, count(cell) AS n_values, count(line_no) - count(cell) AS n_missing,
       CASE WHEN n_values = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["boolean"]}')) THEN 'boolean'
            WHEN n_missing = 0 AND bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["double"]}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN cells USING (file_name, column_no) GROUP BY file_name, column_no, column_name"""

PREDICTION_LINES = r"""
SELECT passenger_id,
       CASE WHEN passenger_id = '' OR regexp_matches(passenger_id, '[,"\r\n]')
            THEN '"' || replace(passenger_id, '"', '""') || '"' ELSE passenger_id END
       || CASE WHEN predicted = 0 THEN ',False' ELSE ',True' END AS csv_line
FROM prediction_log WHERE predicted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY scored_at DESC, entry_id DESC) = 1"""
