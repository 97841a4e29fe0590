"""Evaluation metrics and reports for every model in the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, year

from rankcast.functions.columns import utc_date
from rankcast.functions.scores import apply_threshold
from rankcast.operators import calibration, confusion, distribution, roc, roc_sketch
from rankcast.operators.joins import materialise_summary
from rankcast.sources import reports
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import read_table, write_table
from rankcast.spec import DEFAULT_THRESHOLD

MODEL_KEYS = ("model_tag",)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(_read_scores(spark, data_dir), MODEL_KEYS).drop("mean_score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return roc.roc_curve(_read_scores(spark, data_dir), MODEL_KEYS)


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each logged cross-validation fold and their mean, the tuning objective."""
    return roc.fold_auc(_read_scores(spark, data_dir), MODEL_KEYS)


def monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and calibration by race month, to show when it needs retraining."""
    month = expr("nvl(date_format(race_date, 'yyyy-MM'), 'unknown')")
    return roc.roc_auc(
        _read_scores(spark, data_dir).withColumn("race_month", month),
        [*MODEL_KEYS, "race_month"],
    ).selectExpr(
        *MODEL_KEYS,
        "race_month",
        "positives + negatives AS row_count",
        "mean_score AS mean_prob",
        "positives / (positives + negatives) AS positive_rate",
        "auc",
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's optimal decision thresholds for accuracy and for F1."""
    return roc.best_thresholds(_read_scores(spark, data_dir), MODEL_KEYS)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC with guaranteed bounds, without shuffling its scores."""
    return roc_sketch.bounded_auc(_read_scores(spark, data_dir), MODEL_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting."""
    return roc_sketch.coarse_roc_curve(_read_scores(spark, data_dir), MODEL_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the default threshold."""
    return confusion.confusion_matrix(_read_scores(spark, data_dir), MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages and overall accuracy."""
    return confusion.classification_report(_read_scores(spark, data_dir), MODEL_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and accuracy at thresholds from 30% to 70%."""
    return confusion.threshold_sweep(
        _read_scores(spark, data_dir), MODEL_KEYS
    ).selectExpr(
        *MODEL_KEYS,
        "int(round(100 * threshold)) AS threshold_pct",
        "tn",
        "fp",
        "fn",
        "tp",
        "accuracy",
    )


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten highest-scoring predictions with their true labels."""
    top = confusion.top_predictions(
        _read_scores(spark, data_dir), ["score_id"], MODEL_KEYS
    )
    return top.select(
        *MODEL_KEYS,
        "place",
        "score_id",
        "race_id",
        "finish_pos",
        "pred_prob",
        "true_label",
    )


def high_confidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions scoring at least 70% to ``confident_predictions`` and return each model's hit rate."""
    scores = _read_scores(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "high-confidence")
    write_table(
        confusion.filter_high_confidence(scores), folder, "confident_predictions"
    )
    return confusion.high_confidence_hit_rate(scores, MODEL_KEYS)


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all false positives and false negatives, with counts per model and error type."""
    errors = confusion.find_misclassified(_read_scores(spark, data_dir), MODEL_KEYS)
    return errors.select(
        "score_id",
        *MODEL_KEYS,
        "error_kind",
        "race_id",
        "finish_pos",
        "pred_prob",
        "kind_count",
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin score histogram per model and true label."""
    return distribution.score_histogram(_read_scores(spark, data_dir), MODEL_KEYS)


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the scores per model and true label."""
    return distribution.box_statistics(_read_scores(spark, data_dir), MODEL_KEYS)


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quartiles per model, year and true label, to track class separation over time."""
    by_year = _read_scores(spark, data_dir).withColumn(
        "score_year", year(utc_date("scored_at"))
    )
    return distribution.approximate_quartiles(by_year, [*MODEL_KEYS, "score_year"])


def calibration_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's positive rate in ten score bins and write it as a CSV report."""
    bins = materialise_summary(
        calibration.calibration_bins(_read_scores(spark, data_dir), MODEL_KEYS)
    )
    reports.write_probability_bins(
        bins, output_dir or new_output_folder(spark, "calibration"), MODEL_KEYS
    )
    return bins


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve that maps each model's narrow score range to calibrated probabilities."""
    return calibration.fit_calibration(_read_scores(spark, data_dir), MODEL_KEYS)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration curve per model and return every logged score with its calibrated probability."""
    scores = _read_scores(spark, data_dir)
    calibrated = calibration.with_calibrated_prob(
        scores, calibration.fit_calibration(scores, MODEL_KEYS), MODEL_KEYS
    )
    return calibrated.select(
        "score_id", *MODEL_KEYS, "true_label", "pred_prob", "calibrated_prob"
    )


def predictions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's predictions for spreadsheets and return the rows read back from the files."""
    predictions = _read_scores(spark, data_dir).withColumn(
        "pred_label", apply_threshold(col("pred_prob"), DEFAULT_THRESHOLD)
    )
    path = reports.write_predictions(
        predictions,
        output_dir or new_output_folder(spark, "predictions"),
        by=MODEL_KEYS,
    )
    columns = reports.prediction_columns(predictions)
    exported = reports.read_report(
        spark, path, predictions.select(*columns, *MODEL_KEYS).schema
    )
    # Spark writes empty tags to the null partition. Tags are never null, so restore the empty string.
    return exported.selectExpr("nvl(model_tag, '') AS model_tag", *columns)
