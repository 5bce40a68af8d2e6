"""DuckDB SQL for the results of `marginfold.plans.splits`, using a simple ranking window per class."""

from marginfold.plans.inputs_sql import VALID_CTE

_SPLIT_HASH_EXPR = "md5('split:42:' || passenger_id)"

_SPLIT_CTE = f"""{VALID_CTE},
classes AS (
    SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS t FROM valid_labelled GROUP BY label
),
quotas AS (
    SELECT label, t * m // n
        + (row_number() OVER (ORDER BY t * m % n DESC, label) <= t - sum(t * m // n) OVER ())::INT AS quota
    FROM classes
),
ranked AS (
    SELECT passenger_id, label, row_number() OVER (PARTITION BY label ORDER BY {_SPLIT_HASH_EXPR}) AS place
    FROM valid_labelled
),
split AS (
    SELECT *, CASE WHEN place <= quota THEN 'train' ELSE 'holdout' END AS split_name
    FROM ranked JOIN quotas USING (label)
)"""

SPLIT_ASSIGNMENTS = (
    f"WITH {_SPLIT_CTE} SELECT passenger_id, label, split_name FROM split"
)

FOLDS = f"""WITH {_SPLIT_CTE},
dealt AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1) % 5 AS fold FROM split WHERE split_name = 'train'
),
seats AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
SELECT passenger_id, label, fold::INT AS fold FROM split LEFT JOIN seats USING (label, place)"""

CLASS_DISTRIBUTION = f"""WITH {_SPLIT_CTE},
counts AS (
    SELECT coalesce(split_name, 'all') AS split_name, label, count(*) AS n_rows
    FROM split GROUP BY GROUPING SETS ((split.split_name, label), (label))
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share,
       (row_number() OVER (PARTITION BY split_name ORDER BY n_rows DESC, label))::INT AS share_rank
FROM counts"""

STABLE_SPLIT_ASSIGNMENTS = f"""WITH {VALID_CTE}
SELECT passenger_id, label, CASE WHEN {_SPLIT_HASH_EXPR} <= repeat('c', 32) THEN 'train' ELSE 'holdout' END AS split_name
FROM valid_labelled"""
