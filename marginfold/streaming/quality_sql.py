"""DuckDB SQL for the final tables of `marginfold.streaming.quality`."""

from marginfold.plans.inputs_sql import build_scoring_ctes
from marginfold.streaming.feed_sql import VALID_EVENTS_CTE

CONFUSION_COUNTS = """WITH entries AS (
    SELECT * FROM prediction_log WHERE actual IN (0, 1) AND predicted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY run_id, passenger_id ORDER BY scored_at DESC, entry_id DESC) = 1
)
SELECT run_id,
       count(*) FILTER (actual = 0 AND predicted = 0) AS true_negatives,
       count(*) FILTER (actual = 0 AND predicted = 1) AS false_positives,
       count(*) FILTER (actual = 1 AND predicted = 0) AS false_negatives,
       count(*) FILTER (actual = 1 AND predicted = 1) AS true_positives,
       avg((actual = predicted)::INT) AS accuracy
FROM entries GROUP BY run_id"""

DAILY_ACCURACY = f"""WITH {VALID_EVENTS_CTE},
{build_scoring_ctes("margins", "usable", "event_id, passenger_id, changed_at")},
matched AS (
    SELECT changed_at, margin > 0 AS predicted, transported
    FROM margins e LEFT JOIN outcome_reports r
      ON r.passenger_id = e.passenger_id AND transported IS NOT NULL
     AND reported_at BETWEEN changed_at AND changed_at + INTERVAL 168 HOURS
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT changed_at::DATE AS event_date, count(*) AS n_scored, count(transported) AS n_matched,
       count(*) FILTER (predicted = transported) AS n_correct, n_correct / nullif(n_matched, 0) AS accuracy
FROM matched GROUP BY event_date"""
