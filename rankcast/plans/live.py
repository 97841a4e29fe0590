"""Streaming jobs that process all available input, then return their output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.plans.inputs import (
    CURRENT_PACKAGE,
    WIDE_PACKAGE,
    deploy_package,
    load_saved_model,
)
from rankcast.sources.packages import load_package
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import stream_table
from rankcast.streaming.ingest import ExportLoader
from rankcast.streaming.labels import LiveLabels
from rankcast.streaming.monitoring import DailyConfusion
from rankcast.streaming.predictions import (
    CurrentPredictions,
    DailyHitRates,
    PredictionLog,
)


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
) -> DataFrame:
    """Score incoming race cards with the model in ``package_dir``, defaulting to the registry's wide package."""
    model = load_package(
        spark, package_dir or deploy_package(spark, data_dir, WIDE_PACKAGE)
    )
    job = PredictionLog(spark, output_dir or new_output_folder(spark, "prediction-log"))
    job.start(stream_table(spark, data_dir, "race_cards"), model).awaitTermination()
    return job.read()


def stream_prediction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest prediction per entry, handling revised, duplicate and late-arriving race cards."""
    job = CurrentPredictions(
        spark, output_dir or new_output_folder(spark, "current-predictions")
    )
    cards = stream_table(spark, data_dir, "race_cards")
    job.start(
        cards, load_saved_model(spark, data_dir, CURRENT_PACKAGE)
    ).awaitTermination()
    return job.read()


def stream_settled_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions with results as both arrive, and maintain the hit rate per race day."""
    job = DailyHitRates(spark, output_dir or new_output_folder(spark, "hit-rates"))
    cards, results = (
        stream_table(spark, data_dir, name) for name in ("race_cards", "card_results")
    )
    job.start(
        cards, results, load_saved_model(spark, data_dir, CURRENT_PACKAGE)
    ).awaitTermination()
    return job.read()


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's daily confusion counts and accuracy from the score log."""
    job = DailyConfusion(
        spark, output_dir or new_output_folder(spark, "daily-confusion")
    )
    job.start(stream_table(spark, data_dir, "score_log")).awaitTermination()
    return job.read()


def stream_soft_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain soft labels, updating them when late-arriving rows lower a race's baseline margin."""
    job = LiveLabels(spark, output_dir or new_output_folder(spark, "live-labels"))
    job.start(stream_table(spark, data_dir, "race_runs")).awaitTermination()
    return job.read().select("row_id", "race_id", "gap", "y_soft")


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each export delivery once as it arrives, and summarise line outcomes per file name."""
    job = ExportLoader(spark, output_dir or new_output_folder(spark, "export-loader"))
    job.start(stream_table(spark, data_dir, "run_exports")).awaitTermination()
    return job.summary()
