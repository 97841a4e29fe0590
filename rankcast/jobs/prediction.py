"""Score new data with a saved model package."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from rankcast.functions.columns import quote_identifiers
from rankcast.functions.csv_fields import STRICT, ParseOptions
from rankcast.operators.labels import is_non_winner
from rankcast.operators.scoring import predict, with_predictions
from rankcast.session import run_concurrently
from rankcast.sources.exports import (
    HEADER_COLUMNS,
    LINE_KEY,
    absent_columns,
    fields_for,
    parse_lines,
    quarantined_lines,
    read_lines,
    with_extra_fields,
)
from rankcast.sources.packages import load_package
from rankcast.sources.reports import (
    prediction_columns,
    read_report,
    write_annotated,
    write_predictions,
)
from rankcast.sources.storage import cached
from rankcast.sources.tables import write_table
from rankcast.spec import RACE_SPEC, ColumnSpec


class ScoredExports(NamedTuple):
    """Scoring outputs: the written predictions, quarantined lines and missing features per file."""

    predictions: DataFrame
    quarantine: DataFrame
    absent_features: DataFrame


def predict_table(
    df: DataFrame,
    package_dir: str,
    spec: ColumnSpec = RACE_SPEC,
    keep_winners: bool = False,
) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label`` to a table or stream, using the package's features and threshold."""
    return predict(df, load_package(df.sparkSession, package_dir), spec, keep_winners)


def predict_exports(
    spark: SparkSession,
    input_dir: str,
    package_dir: str,
    output_dir: str,
    spellings: ParseOptions = STRICT,
) -> ScoredExports:
    """Score CSV exports and write a combined ``predictions.csv`` with the standard prediction columns.

    Only the model's feature columns are required. Previous winners are excluded from files that have a
    position column; in other files, every valid line is scored.
    """

    def write_output(scored: DataFrame) -> DataFrame:
        scored = scored.withColumnRenamed(RACE_SPEC.label, "true_label")
        schema = scored.select(
            *quote_identifiers([*LINE_KEY, *prediction_columns(scored)])
        ).schema
        return read_report(
            spark, write_predictions(scored, output_dir, key=LINE_KEY), schema
        )

    return _score_exports(
        spark, input_dir, package_dir, output_dir, spellings, write_output
    )


def annotate_exports(
    spark: SparkSession,
    input_dir: str,
    package_dir: str,
    output_dir: str,
    spellings: ParseOptions = STRICT,
) -> ScoredExports:
    """Score the same lines as :func:`predict_exports`, preserving all input columns in the output.

    ``annotated.csv`` contains one directory per input file. The Parquet table ``annotated`` holds the same lines as
    typed rows, with unrecognised columns in ``extra_names`` and ``extra_values``.
    """

    def write_output(scored: DataFrame) -> DataFrame:
        table = with_extra_fields(scored).drop(
            "file_name", "status", "reason", "text", "absent", *HEADER_COLUMNS
        )
        table = table.selectExpr(
            "* EXCEPT (pred_prob, pred_label)", "pred_prob", "pred_label"
        )
        writes = [
            lambda: write_table(table, output_dir, "annotated"),
            lambda: write_annotated(scored, output_dir),
        ]
        return run_concurrently(spark, writes)[0]

    return _score_exports(
        spark,
        input_dir,
        package_dir,
        output_dir,
        spellings,
        write_output,
        cache_scores=True,
    )


def _score_exports(
    spark: SparkSession,
    input_dir: str,
    package_dir: str,
    output_dir: str,
    spellings: ParseOptions,
    write_output: Callable[[DataFrame], DataFrame],
    cache_scores: bool = False,
) -> ScoredExports:
    """Parse the exports once, pass scored lines to ``write_output`` and report lines that could not be scored.

    Args:
        cache_scores: Enable when ``write_output`` reads its input more than once. All lines are then scored before
            caching, so the scores are stored with the parsed lines and no second cached copy is needed.
    """
    model = load_package(spark, package_dir)
    fields = fields_for(model.features)
    required_cols = model.features.names
    lines = read_lines(spark, input_dir, fields)
    parsed = parse_lines(
        lines, required_cols, fields, spellings=spellings, with_source=True
    )
    with cached(with_predictions(parsed, model) if cache_scores else parsed) as parsed:
        is_eligible = is_non_winner(parsed) | array_contains(
            "absent", RACE_SPEC.position
        )
        eligible_df = parsed.filter("status = 'ok'").filter(is_eligible)
        writes = [
            lambda: write_output(
                eligible_df if cache_scores else with_predictions(eligible_df, model)
            ),
            lambda: write_table(quarantined_lines(parsed), output_dir, "quarantine"),
            lambda: write_table(
                absent_columns(parsed, required_cols), output_dir, "absent_features"
            ),
        ]
        return ScoredExports(*run_concurrently(spark, writes))
