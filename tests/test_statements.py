"""Compare each built-in query's result with its reference SQL run in DuckDB."""

import pytest

from rankcast.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    live,
    live_sql,
    models,
    models_sql,
    prediction,
    prediction_sql,
    preparation,
    preparation_sql,
    training,
    training_sql,
    tuning,
    tuning_sql,
    workflows,
    workflows_sql,
)
from tests.compare import assert_same_table, connect

STATEMENTS = {
    workflows.analysis_report: workflows_sql.ANALYSIS_REPORT,
    preparation.input_profile: preparation_sql.INPUT_PROFILE,
    preparation.time_split: preparation_sql.TIME_SPLIT,
    preparation.split_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.split_whole_races: preparation_sql.SPLIT_WHOLE_RACES,
    preparation.soft_label: preparation_sql.SOFT_LABEL,
    preparation.training_table: preparation_sql.TRAINING_TABLE,
    preparation.soft_label_by_position: preparation_sql.SOFT_LABEL_BY_POSITION,
    preparation.label_shape_grid: preparation_sql.LABEL_SHAPE_GRID,
    preparation.category_codes: preparation_sql.CATEGORY_CODES,
    preparation.feature_matrix: preparation_sql.FEATURE_MATRIX,
    preparation.group_folds: preparation_sql.GROUP_FOLDS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.fold_auc: evaluation_sql.FOLD_AUC,
    evaluation.monthly_auc: evaluation_sql.MONTHLY_AUC,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.top_predictions: evaluation_sql.TOP_PREDICTIONS,
    evaluation.high_confidence: evaluation_sql.HIGH_CONFIDENCE,
    evaluation.misclassified: evaluation_sql.MISCLASSIFIED,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.score_box_stats: evaluation_sql.SCORE_BOX_STATS,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.predictions_export: evaluation_sql.PREDICTIONS_EXPORT,
    prediction.batch_predict: prediction_sql.BATCH_PREDICT,
    prediction.score_labelled: prediction_sql.SCORE_LABELLED,
    prediction.package_comparison: prediction_sql.PACKAGE_COMPARISON,
    prediction.staged_auc: prediction_sql.STAGED_AUC,
    prediction.race_picks: prediction_sql.RACE_PICKS,
    prediction.unseen_categories: prediction_sql.UNSEEN_CATEGORIES,
    explanation.shap_values: explanation_sql.SHAP_VALUES,
    explanation.shap_long: explanation_sql.SHAP_LONG,
    explanation.shap_importance: explanation_sql.SHAP_IMPORTANCE,
    explanation.shap_by_value: explanation_sql.SHAP_BY_VALUE,
    explanation.prediction_reasons: explanation_sql.PREDICTION_REASONS,
    explanation.error_contributions: explanation_sql.ERROR_CONTRIBUTIONS,
    models.package_load_check: models_sql.PACKAGE_LOAD_CHECK,
    models.feature_importance: models_sql.FEATURE_IMPORTANCE,
    models.importance_comparison: models_sql.IMPORTANCE_COMPARISON,
    tuning.search_history: tuning_sql.SEARCH_HISTORY,
    tuning.best_parameters: tuning_sql.BEST_PARAMETERS,
    tuning.early_stopping_replay: tuning_sql.EARLY_STOPPING_REPLAY,
    tuning.median_stopping: tuning_sql.MEDIAN_STOPPING,
    training.boosted_stumps: training_sql.BOOSTED_STUMPS,
    live.stream_predict: live_sql.PREDICTION_LOG,
    live.stream_prediction_upsert: live_sql.CURRENT_PREDICTIONS,
    live.stream_settled_predictions: live_sql.DAILY_HIT_RATES,
    live.stream_daily_confusion: live_sql.DAILY_CONFUSION,
    live.stream_soft_label: live_sql.LIVE_LABELS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    expected = connect(awkward_dir).sql(STATEMENTS[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_dir).toArrow(), expected)
