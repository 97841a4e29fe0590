"""DuckDB reference queries for :mod:`rankcast.plans.prediction`."""

from rankcast.plans.inputs_sql import (
    CANDIDATES_CTE,
    TRAIN_TEST_CTE,
    auc_cte,
    known,
    scores,
    threshold,
)
from rankcast.plans.preparation_sql import VOCABULARY_CTE
from rankcast.spec import CATEGORIES

BATCH_PREDICT = f"""
WITH RECURSIVE {scores("race_cards", "current")}
SELECT entry_id, revision, card_race_id, finish_pos, pred_prob,
       CAST(pred_prob >= {threshold("current")} AS INTEGER) AS pred_label
FROM scored WHERE finish_pos > 1"""

SCORE_LABELLED = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {scores("test", "current")}
SELECT row_id, race_id, finish_pos, {known("margin")} AS margin, next_top3 AS true_label, pred_prob,
       CAST(pred_prob >= 5e-1 AS INTEGER) AS pred_label
FROM scored"""

PACKAGE_COMPARISON = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {scores("test")}, {auc_cte("scored", "package_name", label="next_top3")}
SELECT package_name, trees, coalesce(positives + negatives, 0) AS row_count, mean_score AS mean_prob, auc,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, package_name) AS INTEGER) AS place
FROM (SELECT package_name, CAST(count(DISTINCT tree_no) AS INTEGER) AS trees FROM tree_nodes GROUP BY 1)
LEFT JOIN aucs USING (package_name)"""

STAGED_AUC = f"""
WITH RECURSIVE {TRAIN_TEST_CTE}, {scores("test", "current")},
stages AS (
    SELECT round_no, next_top3, list_reduce(outputs[1:round_no], lambda a, b: a + b) AS so_far
    FROM (SELECT *, unnest(range(1, len(outputs) + 1)) AS round_no FROM scored)),
{auc_cte("stages", "round_no", "so_far", "next_top3")}
SELECT CAST(round_no AS INTEGER) AS round_no, auc, max(auc) OVER (ORDER BY round_no) AS best_so_far,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, round_no) = 1 AS is_best
FROM (SELECT DISTINCT tree_no + 1 AS round_no FROM nodes) LEFT JOIN aucs USING (round_no)"""

RACE_PICKS = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {scores("candidates", "wide")}
SELECT card_race_id,
       CAST(row_number() OVER (PARTITION BY card_race_id ORDER BY pred_prob DESC, entry_id) AS INTEGER)
           AS place,
       entry_id, revision, pred_prob, count(*) OVER (PARTITION BY card_race_id) AS candidates
FROM scored QUALIFY place <= 3"""

UNSEEN_CATEGORIES = f"""
WITH {TRAIN_TEST_CTE}, {VOCABULARY_CTE},
held AS (SELECT * FROM race_cards UNPIVOT (category FOR feature IN ({", ".join(CATEGORIES)})))
SELECT feature, category, count(DISTINCT entry_id) AS entries, min(card_date) AS first_card_date
FROM held ANTI JOIN vocabulary USING (feature, category)
WHERE finish_pos > 1 GROUP BY feature, category"""
