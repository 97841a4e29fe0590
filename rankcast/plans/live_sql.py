"""DuckDB reference queries for the final output tables of :mod:`rankcast.plans.live`."""

from rankcast.plans.evaluation_sql import confusion_counts_sql
from rankcast.plans.inputs_sql import CANDIDATES_CTE, scores, soft_labels_cte, threshold

PREDICTION_LOG = f"""
WITH RECURSIVE {scores("race_cards", "wide")}
SELECT entry_id, revision, card_race_id, pred_prob,
       CAST(pred_prob >= {threshold("wide")} AS INTEGER) AS pred_label
FROM scored WHERE finish_pos > 1"""

CURRENT_PREDICTIONS = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {scores("candidates", "current")}
SELECT entry_id, revision, card_race_id, pred_prob,
       CAST(pred_prob >= {threshold("current")} AS INTEGER) AS pred_label
FROM scored"""

DAILY_HIT_RATES = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {scores("candidates", "current")}
SELECT card_date, count(*) AS entries, count(*) FILTER (picked) AS picks,
       count(*) FILTER (picked AND next_top3 IN (0, 1)) AS settled_picks,
       count(*) FILTER (picked AND next_top3 = 1) AS hits,
       hits / nullif(settled_picks, 0) AS hit_rate
FROM (SELECT *, pred_prob >= {threshold("current")} AS picked FROM scored)
LEFT JOIN (SELECT DISTINCT entry_id, next_top3 FROM card_results) USING (entry_id)
GROUP BY card_date"""

DAILY_CONFUSION = f"""
SELECT model_tag, CAST(make_timestamp(epoch_us(scored_at)) AS DATE) AS score_day, {confusion_counts_sql("5e-1")},
       count(*) - (tn + fp + fn + tp) AS unlabelled, (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy
FROM score_log GROUP BY model_tag, score_day"""

LIVE_LABELS = f"""
WITH {soft_labels_cte("race_runs")}
SELECT row_id, race_id, gap, y_soft FROM soft"""
