"""Schemas, column roles and input tables of the passenger dataset, used by the built-in jobs."""

from __future__ import annotations

from marginfold.roles import Bins, ColumnRoles
from marginfold.sources.csv_reader import CsvField, CsvSchema
from marginfold.sources.tables import InputTable

KEY = "passenger_id"
TARGET = "transported"

# The columns of a passenger manifest and their CSV headers.
MANIFEST_SCHEMA = CsvSchema(
    fields=(
        CsvField("passenger_id", "string", "PassengerId"),
        CsvField("home_planet", "string", "HomePlanet"),
        CsvField("cryo_sleep", "boolean", "CryoSleep"),
        CsvField("cabin", "string", "Cabin"),
        CsvField("destination", "string", "Destination"),
        CsvField("age", "double", "Age"),
        CsvField("vip", "boolean", "VIP"),
        CsvField("room_service", "double", "RoomService"),
        CsvField("food_court", "double", "FoodCourt"),
        CsvField("shopping_mall", "double", "ShoppingMall"),
        CsvField("spa", "double", "Spa"),
        CsvField("vr_deck", "double", "VRDeck"),
        CsvField("full_name", "string", "Name"),
        CsvField("transported", "boolean", "Transported"),
    ),
    key=KEY,
    target=TARGET,
)

# The age groups are child (up to 12), young (up to 25), adult (up to 60) and senior.
COLUMN_ROLES = ColumnRoles(
    keys=(KEY,),
    target=TARGET,
    amounts=("room_service", "food_court", "shopping_mall", "spa", "vr_deck"),
    categories=("home_planet", "cryo_sleep", "destination", "vip"),
    bins=(Bins("age", "age_group", floor=-1.0, edges=(12.0, 25.0, 60.0)),),
)

_ATTRIBUTE_FIELDS = [
    field for field in MANIFEST_SCHEMA.fields if field.name not in (KEY, TARGET)
]
_ATTRIBUTE_SCHEMA = ", ".join(
    f"{field.name} {field.type}" for field in _ATTRIBUTE_FIELDS
)

ATTRIBUTES = [field.name for field in _ATTRIBUTE_FIELDS]
STRING_ATTRIBUTES = [
    field.name for field in _ATTRIBUTE_FIELDS if field.type == "string"
]
BOOLEAN_ATTRIBUTES = [
    field.name for field in _ATTRIBUTE_FIELDS if field.type == "boolean"
]

LABELLED = InputTable(
    "labelled_passengers",
    f"passenger_id string, {_ATTRIBUTE_SCHEMA}, transported boolean",
)
SCORING = InputTable("scoring_passengers", f"passenger_id string, {_ATTRIBUTE_SCHEMA}")
MANIFEST_LINES = InputTable(
    "manifest_lines", "file_name string, line_no bigint, line_text string"
)
FEED = InputTable(
    "passenger_feed",
    "event_id bigint, passenger_id string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + _ATTRIBUTE_SCHEMA,
)
OUTCOME_REPORTS = InputTable(
    "outcome_reports",
    "report_id bigint, passenger_id string, transported boolean, reported_at timestamp_ntz",
)
SEARCH_TRIALS = InputTable(
    "search_trials",
    "study_id bigint, trial_no int, c double, gamma double, fold_scores array<double>, trial_seconds double",
)
SEARCH_BOUNDS = InputTable(
    "search_bounds",
    "study_id bigint, c_low double, c_high double, gamma_low double, gamma_high double",
)
MODEL_RUNS = InputTable(
    "model_runs",
    "run_id bigint, study_id bigint, model_kind string, kernel string, c double, gamma_text string, "
    "fit_seconds double",
)
PREDICTION_LOG = InputTable(
    "prediction_log",
    "entry_id bigint, run_id bigint, passenger_id string, actual int, predicted int, scored_at timestamp_ntz",
)
SAVED_MODELS = InputTable(
    "saved_models",
    "model_id bigint, c double, gamma double, intercept double, home_planet_fill string, "
    "cryo_sleep_fill boolean, destination_fill string, vip_fill boolean, age_fill double, "
    "means array<double>, scales array<double>, indicators array<string>",
)
SUPPORT_VECTORS = InputTable(
    "support_vectors",
    "vector_id bigint, model_id bigint, weight double, coords array<double>",
)

# Ordering columns for deduplication: the version with the highest values is the latest.
FEED_ORDER = ("changed_at", "event_id")
REPORT_ORDER = ("reported_at", "report_id")
LOG_ORDER = ("scored_at", "entry_id")
