"""DuckDB reference queries for :mod:`rankcast.plans.evaluation`."""

from rankcast.plans.inputs_sql import auc_cte

_LABELLED_CTE = "labelled AS (SELECT * FROM score_log WHERE true_label IN (0, 1))"

_ROC_POINTS_CTE = f"""{_LABELLED_CTE},
steps AS (
    SELECT model_tag, pred_prob AS threshold,
           count(*) FILTER (true_label = 0) AS fp_step, count(*) FILTER (true_label = 1) AS tp_step
    FROM labelled GROUP BY model_tag, pred_prob),
points AS (
    SELECT *,
           CAST(sum(fp_step) OVER down AS BIGINT) AS fp,
           CAST(sum(tp_step) OVER down AS BIGINT) AS tp,
           CAST(sum(fp_step) OVER model AS BIGINT) AS negatives,
           CAST(sum(tp_step) OVER model AS BIGINT) AS positives,
           row_number() OVER down > 1
               AND fp_step = lead(fp_step, 1, -1) OVER down
               AND tp_step = lead(tp_step, 1, -1) OVER down AS redundant
    FROM steps
    WINDOW model AS (PARTITION BY model_tag), down AS (PARTITION BY model_tag ORDER BY threshold DESC))"""


def confusion_counts_sql(threshold: str, label: str = "true_label") -> str:
    return f"""
       count(*) FILTER ({label} = 0 AND pred_prob < {threshold}) AS tn,
       count(*) FILTER ({label} = 0 AND pred_prob >= {threshold}) AS fp,
       count(*) FILTER ({label} = 1 AND pred_prob < {threshold}) AS fn,
       count(*) FILTER ({label} = 1 AND pred_prob >= {threshold}) AS tp"""


ROC_AUC = f"""
WITH {auc_cte("score_log", "model_tag")}
SELECT model_tag, positives, negatives, auc FROM aucs"""

FOLD_AUC = f"""
WITH {auc_cte("score_log", "model_tag, fold")}
SELECT model_tag, fold, positives + negatives AS row_count, auc,
       avg(auc) OVER (PARTITION BY model_tag) AS cv_auc
FROM aucs WHERE fold IS NOT NULL"""

MONTHLY_AUC = f"""
WITH by_month AS (SELECT *, coalesce(strftime(race_date, '%Y-%m'), 'unknown') AS race_month FROM score_log),
{auc_cte("by_month", "model_tag, race_month")}
SELECT model_tag, race_month, positives + negatives AS row_count, mean_score AS mean_prob,
       positives / row_count AS positive_rate, auc
FROM aucs"""

ROC_CURVE = f"""
WITH {_ROC_POINTS_CTE},
kept AS (
    SELECT model_tag, threshold, fp, tp, negatives, positives FROM points WHERE NOT redundant
    UNION ALL
    SELECT DISTINCT model_tag, NULL, 0, 0, negatives, positives FROM points)
SELECT model_tag, row_number() OVER (PARTITION BY model_tag ORDER BY fp + tp) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM kept"""

BEST_THRESHOLD = f"""
WITH {_ROC_POINTS_CTE},
judged AS (
    SELECT *, unnest(['accuracy', 'f1']) AS criterion, negatives - fp AS tn, positives - tp AS fn FROM points)
SELECT model_tag, criterion, threshold,
       CASE criterion WHEN 'f1' THEN 2 * tp / (2 * tp + fp + fn)
                      ELSE (tp + tn) / (positives + negatives) END AS best_value,
       tn, fp, fn, tp
FROM judged
QUALIFY row_number() OVER (PARTITION BY model_tag, criterion ORDER BY best_value DESC, threshold DESC) = 1"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_CTE},
cells AS (SELECT model_tag, {confusion_counts_sql("5e-1")} FROM labelled GROUP BY model_tag)
SELECT model_tag, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS pred_label,
       unnest([tn, fp, fn, tp]) AS row_count
FROM cells"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_CTE},
classes AS (
    SELECT model_tag, 'class_' || class AS report_line,
           coalesce(avg(CAST(true_label = class AS INTEGER)) FILTER (guess = class), 0) AS precision_score,
           coalesce(avg(CAST(guess = class AS INTEGER)) FILTER (true_label = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
               AS f1_score,
           count(*) FILTER (true_label = class) AS support,
           avg(CAST(guess = true_label AS INTEGER)) AS accuracy
    FROM (SELECT *, CAST(pred_prob >= 5e-1 AS INTEGER) AS guess, unnest([0, 1]) AS class FROM labelled)
    GROUP BY model_tag, class)
SELECT * FROM classes
UNION ALL
SELECT model_tag, mean, sum(precision_score * weight) / sum(weight), sum(recall_score * weight) / sum(weight),
       sum(f1_score * weight) / sum(weight), CAST(sum(support) AS BIGINT), max(accuracy)
FROM (SELECT *, unnest(['macro_avg', 'weighted_avg']) AS mean, unnest([1, support]) AS weight FROM classes)
GROUP BY model_tag, mean"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_CTE}
SELECT model_tag, threshold_pct, {confusion_counts_sql("threshold_pct / 100")}, (tn + tp) / count(*) AS accuracy
FROM (SELECT *, unnest([30, 40, 50, 60, 70]) AS threshold_pct FROM labelled)
GROUP BY model_tag, threshold_pct"""

TOP_PREDICTIONS = """
SELECT model_tag,
       CAST(row_number() OVER (PARTITION BY model_tag ORDER BY pred_prob DESC, score_id) AS INTEGER) AS place,
       score_id, race_id, finish_pos, pred_prob, true_label
FROM score_log QUALIFY place <= 10"""

HIGH_CONFIDENCE = """
SELECT model_tag,
       count(*) FILTER (pred_prob >= 7e-1) AS selected_rows,
       count(*) FILTER (pred_prob >= 7e-1 AND true_label IN (0, 1)) AS labelled_rows,
       count(*) FILTER (pred_prob >= 7e-1 AND true_label = 1) AS hits,
       hits / nullif(labelled_rows, 0) AS hit_rate
FROM score_log GROUP BY model_tag"""

MISCLASSIFIED = """
SELECT score_id, model_tag,
       CASE true_label WHEN 0 THEN 'false_positive' ELSE 'false_negative' END AS error_kind,
       race_id, finish_pos, pred_prob, count(*) OVER (PARTITION BY model_tag, true_label) AS kind_count
FROM score_log WHERE true_label = CAST(pred_prob < 5e-1 AS INTEGER)"""

SCORE_HISTOGRAM = f"""
WITH {_LABELLED_CTE},
spans AS (
    SELECT model_tag, true_label, CASE WHEN min(pred_prob) = max(pred_prob) THEN 5e-1 ELSE 0 END AS padding,
           min(pred_prob) - padding AS lo, (max(pred_prob) + padding - lo) / 50 AS width
    FROM labelled GROUP BY model_tag, true_label),
binned AS (
    SELECT model_tag, true_label, score_id,
           len(list_filter(range(1, 50), lambda i: lo + i * width <= pred_prob)) AS bin_no
    FROM labelled JOIN spans USING (model_tag, true_label))
SELECT model_tag, true_label, CAST(bin_no AS INTEGER) AS bin_no,
       lo + bin_no * width AS bin_left, lo + (bin_no + 1) * width AS bin_right, count(score_id) AS row_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM spans) LEFT JOIN binned USING (model_tag, true_label, bin_no)
GROUP BY ALL"""

SCORE_BOX_STATS = f"""
WITH {_LABELLED_CTE},
boxes AS (
    SELECT model_tag, true_label, count(*) AS row_count, quantile_cont(pred_prob, 25e-2) AS q1,
           quantile_cont(pred_prob, 5e-1) AS q2, quantile_cont(pred_prob, 75e-2) AS q3
    FROM labelled GROUP BY model_tag, true_label),
whiskers AS (
    SELECT boxes.*,
           least(min(q1), min(pred_prob) FILTER (pred_prob >= q1 - 15e-1 * (q3 - q1))) AS whisker_low,
           greatest(max(q3), max(pred_prob) FILTER (pred_prob <= q3 + 15e-1 * (q3 - q1))) AS whisker_high
    FROM boxes JOIN labelled USING (model_tag, true_label) GROUP BY ALL)
SELECT whiskers.*,
       count(*) FILTER (pred_prob < whisker_low) AS outliers_low,
       count(*) FILTER (pred_prob > whisker_high) AS outliers_high
FROM whiskers JOIN labelled USING (model_tag, true_label) GROUP BY ALL"""

CALIBRATION_BINS = f"""
WITH {_LABELLED_CTE},
spans AS (
    SELECT model_tag, max(pred_prob) - min(pred_prob) AS extent,
           CASE WHEN extent > 0 THEN 0 WHEN min(pred_prob) = 0 THEN 1e-3 ELSE 1e-3 * min(pred_prob) END
               AS padding,
           min(pred_prob) - padding AS lo, (max(pred_prob) + padding - lo) / 10 AS width
    FROM labelled GROUP BY model_tag),
binned AS (
    SELECT *, CAST(len(list_filter(range(1, 10), lambda i: lo + i * width < pred_prob)) AS INTEGER) AS bin_no
    FROM labelled JOIN spans USING (model_tag))
SELECT model_tag, bin_no,
       lo + bin_no * width - CASE bin_no WHEN 0 THEN 1e-3 * extent ELSE 0 END AS bin_left,
       lo + (bin_no + 1) * width AS bin_right,
       (bin_left + bin_right) / 2 AS bin_center,
       count(*) AS row_count, count(*) FILTER (true_label = 1) AS positive_count,
       avg(true_label) AS positive_rate
FROM binned GROUP BY model_tag, bin_no, lo, width, extent"""

PREDICTIONS_EXPORT = """
SELECT model_tag, race_id, finish_pos, CASE WHEN NOT isnan(margin) THEN margin END AS margin,
       true_label, pred_prob, CAST(pred_prob >= 5e-1 AS INTEGER) AS pred_label
FROM score_log"""
