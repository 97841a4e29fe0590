"""DuckDB reference queries for :mod:`rankcast.plans.workflows`, excluding the exports, which DuckDB cannot decode."""

from rankcast.plans.evaluation_sql import confusion_counts_sql
from rankcast.plans.inputs_sql import TRAIN_TEST_CTE, auc_cte, shap_cte

ANALYSIS_REPORT = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {shap_cte("(FROM train UNION ALL FROM test)")},
{auc_cte("scored", "side", label="next_top3")},
leader AS (
    SELECT feature, avg(abs(shap)) AS size FROM shap JOIN numbered USING (row_no)
    WHERE side = 'train' GROUP BY feature ORDER BY size DESC, feature LIMIT 1)
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
       (SELECT auc FROM aucs WHERE side = 'test') AS auc, {confusion_counts_sql("5e-1", "next_top3")},
       (SELECT feature FROM nodes WHERE node_kind <> 'leaf'
        GROUP BY feature ORDER BY sum(gain) DESC, feature LIMIT 1) AS top_gain_feature,
       (SELECT feature FROM leader) AS top_shap_feature, (SELECT size FROM leader) AS top_shap
FROM scored WHERE side = 'test'"""
