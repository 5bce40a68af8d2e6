"""Small versions of all input tables, consisting mostly of edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta

from marginfold import passengers
from tests.helpers import write_table

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 1)

EDGE_CASE_IDS = [
    "",
    " padded ",
    "#1",
    "a,b",
    'say "x"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "007",
    "NA",
    "\U0001f600",
]
PLANETS = [
    "Aro",
    "Aro",
    "aro",
    "Aro ",
    "Ér",
    "Ér",
    "",
    "～",
    "\U0001f600",
    "x=y",
    "NaN",
    "it's",
    None,
]
DESTINATIONS = ["Far, Out", "Near", "Near", "", None]
AGES = [
    0.0,
    -0.0,
    -0.5,
    12.0,
    12.5,
    25.0,
    26.0,
    60.0,
    60.5,
    999.0,
    INF,
    NAN,
    None,
] * 3 + [-1.0, -INF]
AMOUNTS = [0.0, 0.0, 0.0, -0.0, -0.5, 1.0, 9.0, 250.5, 1e7, NAN, None] * 12 + [
    -1.0,
    INF,
    -INF,
]

HEADER = "PassengerId,HomePlanet,CryoSleep,Age,Spa,Name,Transported"

# Synthetic, deliberately malformed manifests.
MANIFESTS = {
    "a plain+%41.csv": [
        HEADER,
        '001,Aro,True,39.0,1e3,"Doe, ""J""",FALSE',
        "001,Aro,tRuE,+.5,-inf,back\\slash,",
        "",
        '"002","NA","","5.","None"," padded ","true"',
        "003,Aro,True,inf,1E-2,\U0001f600,True",
        '004,Aro,True,1,1,"open,True',
        '005,Aro,True,1,1,in"side,True',
        '006,Aro,True,1,1,"after"wards,True',
        "007,Aro,True,1,1,short",
        "008,Aro,True,1,1,long,True,",
        *(
            f"009,Aro,True,{number},1,x,True"
            for number in (" 1", "1d", "+inf", "Infinity", "0x1", ".", "1e", "١")
        ),
        *(f"010,Aro,{flag},1,1,x,True" for flag in ("yes", "1", "true ", "falſe")),
        "NULL,Aro,True,1,1,x,True",
        ",Aro,True,oops,1,x,True",
        HEADER,
        " ",
        '011,Aro,False,1,1,"' + 'x"",' * 20_000 + '",False',
    ],
    "b.csv": [
        '"Age",Remarks,PassengerId,Age,passengerid,VIP',
        "7,hi,001,oops,z,",
        "-8,NA,0012,1,z,",
        "9,,001,2,z,",
    ],
    "c.csv": [HEADER, "001,Later,False,1,1,x,True"],
    "digits.csv": ["PassengerId,Long,Gaps", "1,1234567890123456789,1", "+2,1,NA"],
    "header_only.csv": [HEADER],
    "empty_header.csv": ["", "001"],
    "broken_header.csv": ['"PassengerId', "001", '"'],
    "no_id.csv": ["Age,,NA", "1,2,3"],
}


def _random_attributes(rng: random.Random) -> dict:
    return {
        "home_planet": rng.choice(PLANETS),
        "cryo_sleep": rng.choice([True, False, None]),
        "cabin": rng.choice(["Z/0/M", "Z/0/M", f"A/{rng.randrange(50)}/L", None]),
        "destination": rng.choice(DESTINATIONS),
        "age": rng.choice(AGES),
        "vip": rng.choice([False, None]),
        **{name: rng.choice(AMOUNTS) for name in passengers.COLUMN_ROLES.amounts},
        "shopping_mall": 0.1,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps, so that ties and gaps of exactly one week are common."""
    return START_TIME + timedelta(
        hours=12 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_trial(rng: random.Random, study_id: int, trial_no: int) -> dict:
    scores = [rng.choice([0.0, 0.7, 0.75, 0.8, 1.0]) for _ in range(5)]
    invalid_scores = [
        None,
        [],
        scores[:4],
        [*scores, 0.5],
        [None, *scores[1:]],
        [NAN, *scores[1:]],
        [1.01, *scores[1:]],
    ]
    return {
        "study_id": study_id,
        "trial_no": trial_no,
        "c": rng.choice([0.5, 1.0, 10.0, 100.0, 150.0, -1.0, NAN, INF]),
        "gamma": rng.choice([0.001, 0.01, 0.1, 1.0, 0.0, NAN]),
        "fold_scores": (
            rng.choice(invalid_scores)
            if study_id == 3 or rng.random() < 0.3
            else scores
        ),
        "trial_seconds": None if study_id == 4 else rng.choice([1.5, 20.0, NAN, None]),
    }


def _random_model(rng: random.Random, model_id: int, indicators: list[str]) -> dict:
    return {
        "model_id": model_id,
        "c": 1.0,
        "gamma": 0.05,
        "intercept": rng.uniform(-0.1, 0.1),
        "home_planet_fill": rng.choice(["Aro", "x=y"]),
        "cryo_sleep_fill": rng.random() < 0.5,
        "destination_fill": "",
        "vip_fill": True,
        "age_fill": rng.choice([12.0, 30.0]),
        "means": [rng.random() for _ in range(6)],
        "scales": [2 + rng.random() for _ in range(6)],
        "indicators": indicators,
    }


def write_edge_case_tables(directory, seed: int = 7) -> None:
    rng = random.Random(seed)
    labelled_ids = [*EDGE_CASE_IDS, *(f"L{i:03d}" for i in range(290))]
    scoring_ids = [*EDGE_CASE_IDS[:3], *(f"S{i:03d}" for i in range(100))]
    feed_ids = [
        *scoring_ids[:40],
        *labelled_ids[20:30],
        *(f"F{i}" for i in range(30)),
        None,
        *["hot"] * 40,
    ]
    unseen_values = {"home_planet": "Unseen", "vip": True, "shopping_mall": 5.0}
    outcomes = [True, False] * 5 + [None]
    classes = [0, 1] * 8 + [2, None]

    models = [
        _random_model(
            rng,
            5,
            [
                "vip=true",
                "home_planet=x=y",
                "destination=",
                "home_planet=Aro",
                "vip=true",
            ],
        ),
        _random_model(rng, -1, []),
        _random_model(rng, 2, ["cryo_sleep=false"]),
    ]
    coords_by_model = {
        5: [[rng.uniform(-1, 2) for _ in range(11)] for _ in range(8)],
        -1: [[0.0] * 6],
    }
    tables = {
        passengers.LABELLED: [
            {
                "passenger_id": passenger_id,
                **_random_attributes(rng),
                "transported": rng.choice(outcomes),
            }
            for passenger_id in labelled_ids
        ],
        passengers.SCORING: [
            {
                "passenger_id": passenger_id,
                **_random_attributes(rng),
                **(unseen_values if rng.random() < 0.2 else {}),
            }
            for passenger_id in scoring_ids
        ],
        passengers.MANIFEST_LINES: [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, lines in MANIFESTS.items()
            for line_no, text in enumerate(lines, 1)
        ]
        + [{"file_name": "no_header.csv", "line_no": 4, "line_text": "001"}],
        passengers.FEED: [
            {
                "event_id": event_id,
                "passenger_id": rng.choice(feed_ids),
                "changed_at": _random_timestamp(rng) if rng.random() < 0.85 else None,
                "received_at": _random_timestamp(rng),
                **_random_attributes(rng),
            }
            for event_id in range(300)
        ],
        passengers.OUTCOME_REPORTS: [
            {
                "report_id": report_id,
                "passenger_id": rng.choice([*feed_ids, "unknown"]),
                "transported": rng.choice(outcomes),
                "reported_at": _random_timestamp(rng),
            }
            for report_id in range(200)
        ],
        passengers.SEARCH_TRIALS: [
            *(
                _random_trial(rng, study_id, trial_no)
                for study_id in range(-2, 9)
                for trial_no in range(rng.randrange(1, 22))
            ),
            *(
                _random_trial(rng, 99, trial_no)
                for trial_no in rng.sample(range(-9000, 30000), 200)
            ),
        ],
        passengers.MODEL_RUNS: [
            {
                "run_id": run_id,
                "study_id": rng.choice([1, 1, 1, 3, 99, 1234, None]),
                "model_kind": rng.choice(
                    ["baseline", "baseline", "tuned", "tuned", "Tuned"]
                ),
                "kernel": "RBF",
                "c": 1.0,
                "gamma_text": rng.choice(
                    [
                        "scale",
                        "Scale",
                        "0.5",
                        "1e-3",
                        " 1",
                        "inf",
                        "+.5",
                        "1d",
                        "NaN",
                        "1\n",
                    ]
                ),
                "fit_seconds": rng.choice([2.0, NAN, None]),
            }
            for run_id in range(2, 30)
        ],
        passengers.PREDICTION_LOG: [
            {
                "entry_id": entry_id,
                "run_id": rng.choice([7, rng.randrange(25), rng.randrange(60)]),
                "passenger_id": rng.choice([*labelled_ids[:25], "unknown"]),
                "actual": rng.choice(classes),
                "predicted": rng.choice(classes),
                "scored_at": START_TIME + timedelta(seconds=rng.randrange(3)),
            }
            for entry_id in range(600)
        ],
        passengers.SAVED_MODELS: models,
        passengers.SUPPORT_VECTORS: [
            {
                "vector_id": -i,
                "model_id": model_id,
                "weight": rng.uniform(-1, 1),
                "coords": rng.choice(coords_by_model[model_id]),
            }
            for i, model_id in enumerate([5] * 20 + [-1] * 2)
        ]
        + [{"vector_id": 1, "model_id": 77, "weight": 1.0, "coords": [None]}],
    }
    log_tables = (
        passengers.FEED,
        passengers.OUTCOME_REPORTS,
        passengers.SEARCH_TRIALS,
        passengers.PREDICTION_LOG,
    )
    for table, rows in tables.items():
        write_table(
            directory,
            table,
            _add_duplicates(rng, rows) if table in log_tables else rows,
        )
