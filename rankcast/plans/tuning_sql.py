"""DuckDB reference queries for :mod:`rankcast.plans.tuning`."""

from rankcast.learning.params import SEARCH_SPACE

_CURVE_ROUNDS_CTE = """
steps AS (
    SELECT trial_id, fold, CAST(generate_subscripts(aucs, 1) AS INTEGER) AS round_no, unnest(aucs) AS auc
    FROM (SELECT DISTINCT * FROM trial_curves))"""

_EARLY_STOPPING_CTE = f"""{_CURVE_ROUNDS_CTE},
judged AS (
    SELECT *, auc > coalesce(max(auc) OVER (
                  PARTITION BY trial_id, fold ORDER BY round_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS improves
    FROM steps),
tracked AS (
    SELECT trial_id, fold, max(round_no) OVER (PARTITION BY trial_id, fold) AS rounds, round_no AS stop_round,
           max(round_no) FILTER (improves) OVER so_far AS best_round, max(auc) OVER so_far AS best_auc
    FROM judged WINDOW so_far AS (PARTITION BY trial_id, fold ORDER BY round_no)),
stops AS (
    SELECT * FROM tracked WHERE stop_round IN (best_round + 200, rounds)
    QUALIFY row_number() OVER (PARTITION BY trial_id, fold ORDER BY stop_round) = 1)"""

_CV_AUC_CTE = f"""{_EARLY_STOPPING_CTE},
means AS (
    SELECT trial_id, list_reduce(list(best_auc ORDER BY fold), lambda a, b: a + b) / 5 AS mean
    FROM stops WHERE fold BETWEEN 0 AND 4 GROUP BY trial_id HAVING count(*) = 5),
valued AS (
    SELECT *, cv_auc IS NOT NULL AND row_number() OVER (
                  PARTITION BY study_id ORDER BY cv_auc DESC NULLS LAST, trial_no, trial_id) = 1 AS is_best,
           count(cv_auc) OVER (PARTITION BY study_id) AS valued_trials
    FROM (SELECT *, CASE trial_state WHEN 'complete' THEN mean END AS cv_auc
          FROM search_trials LEFT JOIN means USING (trial_id)))"""

EARLY_STOPPING_REPLAY = f"WITH {_EARLY_STOPPING_CTE} SELECT *, rounds - stop_round AS rounds_saved FROM stops"

SEARCH_HISTORY = f"""
WITH {_CV_AUC_CTE}
SELECT trial_id, study_id, trial_no, trial_state, cv_auc,
       max(cv_auc) OVER (PARTITION BY study_id ORDER BY trial_no) AS best_so_far, is_best
FROM valued"""

BEST_PARAMETERS = f"""
WITH {_CV_AUC_CTE}
SELECT study_id, trial_id, trial_no, cv_auc, valued_trials, {", ".join(SEARCH_SPACE)}
FROM valued WHERE is_best"""

MEDIAN_STOPPING = f"""
WITH {_CURVE_ROUNDS_CTE},
logged AS (
    SELECT trial_id, study_id, trial_no, trial_state, round_no, auc,
           max(auc) OVER (PARTITION BY trial_id ORDER BY round_no) AS best
    FROM steps JOIN search_trials USING (trial_id) WHERE fold = 0),
compared AS (
    SELECT own.trial_id, own.study_id, own.round_no, own.best,
           count(peer.auc) AS reached, list_sort(list(peer.auc)) AS peer_aucs
    FROM logged own LEFT JOIN logged peer
      ON peer.study_id = own.study_id AND peer.round_no = own.round_no
     AND peer.trial_no < own.trial_no AND peer.trial_state = 'complete'
    GROUP BY ALL),
judged AS (
    SELECT *, (peer_aucs[(reached + 1) // 2] + peer_aucs[reached // 2 + 1]) / 2 AS middle,
           max(reached) OVER (PARTITION BY trial_id) >= 5 AND best < middle AS weak
    FROM compared)
SELECT trial_id, study_id, CAST(max(reached) AS INTEGER) AS peers,
       min(round_no) FILTER (weak) AS prune_round,
       arg_min(best, round_no) FILTER (weak) AS best_auc,
       arg_min(middle, round_no) FILTER (weak) AS peer_median
FROM judged GROUP BY trial_id, study_id"""
