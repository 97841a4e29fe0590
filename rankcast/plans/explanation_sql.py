"""DuckDB reference queries for :mod:`rankcast.plans.explanation`."""

from rankcast.plans.inputs_sql import (
    CANDIDATES_CTE,
    TRAIN_TEST_CTE,
    shap_cte,
    threshold,
)
from rankcast.spec import CORE_FEATURES

_BIAS_SUBQUERY = """(
    SELECT sum(mean) FROM (
        SELECT sum(leaf_value * cover) / sum(cover) AS mean
        FROM nodes WHERE node_kind = 'leaf' GROUP BY tree_no))"""

SHAP_VALUES = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("train")}
SELECT row_id, {", ".join(f"wide_shap.{name} AS shap_{name}" for name in CORE_FEATURES.names)},
       {_BIAS_SUBQUERY} AS bias, raw_score
FROM scored JOIN wide_shap USING (row_no)"""

SHAP_LONG = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("train")}
SELECT row_id, feature, number_value, category_value, shap FROM shap JOIN numbered USING (row_no)"""

SHAP_IMPORTANCE = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("train")}
SELECT feature, avg(abs(shap)) AS mean_abs_shap,
       CAST(row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature) AS INTEGER) AS place, {_BIAS_SUBQUERY} AS bias
FROM shap GROUP BY feature"""

SHAP_BY_VALUE = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("train")}
SELECT feature,
       count(*) FILTER (number_value IS NOT NULL OR category_value IS NOT NULL)
           OVER (PARTITION BY feature ORDER BY number_value NULLS FIRST, category_value NULLS FIRST)
           AS value_no,
       number_value, category_value, count(*) AS row_count,
       avg(shap) AS mean_shap, min(shap) AS min_shap, max(shap) AS max_shap
FROM shap GROUP BY feature, number_value, category_value"""

PREDICTION_REASONS = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {shap_cte("candidates")}
SELECT entry_id,
       CAST(row_number() OVER (PARTITION BY entry_id ORDER BY abs(shap) DESC, feature) AS INTEGER) AS place,
       feature, shap, pred_prob
FROM shap JOIN scored USING (row_no) QUALIFY place <= 3"""

ERROR_CONTRIBUTIONS = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("test")},
judged AS (
    SELECT row_no, CASE WHEN pred_prob >= {threshold("current")} THEN ['fp', 'tp'] ELSE ['tn', 'fn'] END AS kinds,
           next_top3
    FROM scored WHERE next_top3 IN (0, 1))
SELECT kinds[next_top3 + 1] AS outcome, feature, count(*) AS row_count,
       avg(shap) AS mean_shap, avg(abs(shap)) AS mean_abs_shap
FROM shap JOIN judged USING (row_no) GROUP BY ALL"""
