"""DuckDB reference queries for :mod:`rankcast.plans.preparation`."""

from rankcast.plans.inputs_sql import (
    CORE_FEATURES_SQL,
    TRAIN_TEST_CTE,
    auc_cte,
    known,
    soft_labels_cte,
)
from rankcast.spec import CATEGORIES, NUMERIC_FEATURES, RACE_SPEC

INPUT_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) AS total_rows,
       count(*) - count({known(name) if name in (*NUMERIC_FEATURES, "margin") else name}) AS missing_rows,
       missing_rows / nullif(total_rows, 0) AS missing_share
FROM race_runs""" for name, role in RACE_SPEC.roles.items())

TIME_SPLIT = f"""
WITH {TRAIN_TEST_CTE}
SELECT row_id, race_date, side, time_index - CASE side WHEN 'test' THEN cut ELSE 0 END AS side_index
FROM sided"""

SPLIT_SUMMARY = f"""
WITH {TRAIN_TEST_CTE}
SELECT side, count(row_id) AS all_rows, count(*) FILTER (finish_pos > 1) AS non_winners,
       min(race_date) AS first_date, max(race_date) AS last_date
FROM (VALUES ('train'), ('test')) AS both_sides (side) LEFT JOIN sided USING (side)
GROUP BY side"""

SPLIT_WHOLE_RACES = f"""
WITH {TRAIN_TEST_CTE},
marked AS (
    SELECT *, side = 'test' AND race_id IS NOT NULL
              AND bool_or(side = 'train') OVER (PARTITION BY race_id) AS moved
    FROM sided)
SELECT row_id, race_id, CASE WHEN moved THEN 'train' ELSE side END AS side, moved FROM marked"""

SOFT_LABEL = f"""
WITH {soft_labels_cte("race_runs")}
SELECT row_id, race_id, finish_pos, gap, y_soft FROM soft"""

TRAINING_TABLE = f"""
WITH {TRAIN_TEST_CTE}, {soft_labels_cte("train")}
SELECT row_id, race_id, {CORE_FEATURES_SQL}, y_soft, next_top3 FROM soft"""

SOFT_LABEL_BY_POSITION = f"""
WITH {TRAIN_TEST_CTE}, {soft_labels_cte("train")}
SELECT finish_pos, count(*) AS row_count, count(y_soft) AS soft_rows, avg(y_soft) AS mean_soft,
       avg(next_top3) FILTER (next_top3 IN (0, 1)) AS top3_rate
FROM soft GROUP BY finish_pos"""

LABEL_SHAPE_GRID = f"""
WITH {TRAIN_TEST_CTE}, {soft_labels_cte("train")},
grid AS (
    SELECT CAST(range AS INTEGER) AS grid_no,
           [5e-1, 1, 3, 8, 20][range // 4 + 1] AS alpha,
           [0, 3e-1, 8e-1, 15e-1][range % 4 + 1] AS gamma
    FROM range(20)),
shaped AS (
    SELECT grid_no, next_top3,
           round(least(greatest(exp(-alpha * gap - gamma * (finish_pos - 2)), 1e-6), 1 - 1e-6), 9) AS y
    FROM grid JOIN soft ON gap IS NOT NULL),
{auc_cte("shaped", "grid_no", "y", "next_top3")}
SELECT grid_no, alpha, gamma, mean_soft, auc,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, grid_no) = 1 AS is_best
FROM grid
LEFT JOIN (SELECT grid_no, avg(y) AS mean_soft FROM shaped GROUP BY grid_no) USING (grid_no)
LEFT JOIN aucs USING (grid_no)"""

VOCABULARY_CTE = f"""
vocabulary AS (
    SELECT feature, category,
           CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code,
           count(*) AS row_count
    FROM train UNPIVOT (category FOR feature IN ({", ".join(CATEGORIES)}))
    GROUP BY feature, category)"""

CATEGORY_CODES = f"WITH {TRAIN_TEST_CTE}, {VOCABULARY_CTE} SELECT * FROM vocabulary"

_CATEGORY_CODES_SQL = ", ".join(
    f"coalesce((SELECT code FROM vocabulary WHERE feature = '{name}' AND category = {name}), -1)"
    for name in CATEGORIES
)

FEATURE_MATRIX = f"""
WITH {TRAIN_TEST_CTE}, {VOCABULARY_CTE}
SELECT row_id, side, [{", ".join(map(known, NUMERIC_FEATURES))}] AS numbers, [{_CATEGORY_CODES_SQL}] AS codes
FROM sided WHERE finish_pos > 1"""

GROUP_FOLDS = f"""
WITH RECURSIVE {TRAIN_TEST_CTE},
races AS MATERIALIZED (
    SELECT race_id, count(*) AS race_rows, row_number() OVER (ORDER BY count(*) DESC, race_id) AS turn
    FROM train WHERE race_id IS NOT NULL GROUP BY race_id),
dealt AS (
    SELECT CAST(0 AS BIGINT) AS turn, 0 AS fold, CAST([0, 0, 0, 0, 0] AS BIGINT[]) AS loads
    UNION ALL
    SELECT races.turn, lightest - 1,
           list_transform(loads, lambda held, i: held + CASE WHEN i = lightest THEN race_rows ELSE 0 END)
    FROM (SELECT *, list_position(loads, list_min(loads)) AS lightest FROM dealt) AS so_far
    JOIN races ON races.turn = so_far.turn + 1)
SELECT race_id, race_rows, fold, CAST(sum(race_rows) OVER (PARTITION BY fold) AS BIGINT) AS fold_rows
FROM races JOIN dealt USING (turn)"""
