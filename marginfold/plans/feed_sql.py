"""DuckDB reference queries for `marginfold.plans.feed`."""

from marginfold.plans.inputs_sql import (
    ATTRIBUTES,
    VALID_NUMBERS_PREDICATE,
    render_per_column,
    build_scoring_ctes,
)

_LATEST_CTE = """latest AS (
    SELECT * FROM passenger_feed WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, event_id DESC) = 1
)"""

_MERGED_CTE = f"""{_LATEST_CTE},
merged AS (
    SELECT passenger_id, {render_per_column("CASE WHEN event_id IS NULL THEN s.{0} ELSE e.{0} END AS {0}", ATTRIBUTES)},
           event_id, CASE WHEN event_id IS NULL THEN 'kept' WHEN s.passenger_id IS NULL THEN 'inserted'
                          ELSE 'updated' END AS merge_action
    FROM scoring_passengers s FULL JOIN latest e USING (passenger_id)
)"""

MERGED_PASSENGERS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

OLD_AND_NEW_PREDICTIONS = f"""WITH {_MERGED_CTE},
{build_scoring_ctes("earlier", "scoring_passengers", "passenger_id")},
{build_scoring_ctes("later", "merged", "passenger_id")}
SELECT passenger_id, event_id IS NOT NULL AS touched, earlier.margin > 0 AS old_transported,
       later.margin > 0 AS new_transported
FROM merged LEFT JOIN earlier USING (passenger_id) LEFT JOIN later USING (passenger_id)"""

FEED_LABELS = f"""WITH {_LATEST_CTE},
outcomes AS (
    SELECT passenger_id, first(transported::INT ORDER BY reported_at DESC, report_id DESC) AS label
    FROM outcome_reports WHERE transported IS NOT NULL GROUP BY passenger_id
),
kept AS (
    SELECT passenger_id, event_id, label FROM latest LEFT JOIN outcomes USING (passenger_id) WHERE {VALID_NUMBERS_PREDICATE}
),
trained AS (
    SELECT passenger_id FROM kept WHERE label IS NOT NULL
    UNION SELECT passenger_id FROM labelled_passengers WHERE transported IS NOT NULL AND {VALID_NUMBERS_PREDICATE}
)
SELECT *, (SELECT count(*) FROM trained) AS n_fitted FROM kept"""
