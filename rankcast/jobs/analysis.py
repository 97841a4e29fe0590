"""Compute evaluation metrics, feature importance and SHAP explanations for a fitted model in one run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from rankcast.functions.columns import quote_identifiers
from rankcast.functions.csv_fields import STRICT, ParseOptions
from rankcast.jobs.ingest import write_parsed
from rankcast.operators.calibration import calibration_bins
from rankcast.operators.confusion import (
    SWEEP_THRESHOLDS,
    classification_report,
    threshold_sweep,
    top_predictions,
)
from rankcast.operators.contributions import (
    compute_shap_importance,
    summarise_shap,
    dependence_sample,
)
from rankcast.operators.distribution import box_statistics, score_histogram
from rankcast.operators.importance import (
    model_importance,
    filter_gain_importance,
    top_features,
)
from rankcast.operators.labels import non_winners
from rankcast.operators.partitioning import ensure_parallelism
from rankcast.operators.roc import roc_auc, roc_curve, cumulative_score_counts
from rankcast.operators.scoring import score_labelled
from rankcast.operators.splits import TimeSplit, summarise_split
from rankcast.session import run_concurrently
from rankcast.sources.exports import (
    HEADER_COLUMNS,
    LINE_KEY,
    absent_columns,
    fields_for,
    parse_lines,
    read_lines,
    select_valid_rows,
)
from rankcast.sources.packages import load_package
from rankcast.sources.reports import (
    prediction_columns,
    write_importance,
    write_predictions,
    write_probability_bins,
)
from rankcast.sources.storage import cached, reliable_checkpoint
from rankcast.sources.tables import write_table
from rankcast.spec import RACE_SPEC, ColumnSpec
from rankcast.trees.model import RankModel

DEPENDENCE_FEATURES = 3


def analyse_model(
    model: RankModel, split: TimeSplit, output_dir: str, spec: ColumnSpec = RACE_SPEC
) -> dict[str, DataFrame]:
    """Evaluate a model on the test set at its own threshold and compute SHAP values on the training set.

    Writes ``predictions.csv``, ``feature_importance.csv`` and ``probability_bin_analysis.csv``, plus
    Parquet tables under ``tables/``, which are returned keyed by name. A rerun overwrites all outputs. The test
    set is scored and ranked once, SHAP takes one pass over the training set, and the analyses run concurrently.
    """
    with cached(_score_for_analysis(split.test, model, spec)) as scored:
        summary = write_table(
            summarise_split(split, spec), f"{output_dir}/tables", "split_summary"
        )
        train_row_count = summary.filter("side = 'train'").first().non_winners
        tables = _run_analyses(
            model, scored, split.train, train_row_count, output_dir, spec
        )
    return tables | {"split_summary": summary}


def analyse_exports(
    spark: SparkSession,
    input_dir: str,
    package_dir: str,
    output_dir: str,
    threshold: float | None = None,
    spellings: ParseOptions = STRICT,
) -> dict[str, DataFrame]:
    """Evaluate and explain a saved model on new labelled CSV exports, without splitting or fitting.

    Writes the same analyses as :func:`analyse_model` at ``threshold`` (default: the model's), plus the typed ``runs``
    and ``quarantine`` tables. ``absent_columns`` lists files missing a feature, position or label column,
    and ``line_counts`` reports how many lines were scored and how many of those have a label.
    """
    model = load_package(spark, package_dir)
    model = model if threshold is None else replace(model, prob_threshold=threshold)
    spec = ColumnSpec(key=LINE_KEY, features=model.features)
    fields = fields_for(model.features)
    required_cols = [*model.features.names, spec.position, spec.label]
    lines = read_lines(spark, input_dir, fields)
    parsed = parse_lines(
        lines, required_cols, fields, spellings=spellings, with_source=True
    )
    # Reduce the cache size: raw text is only needed for quarantined lines, and the header columns are unused.
    with cached(
        parsed.drop(*HEADER_COLUMNS).withColumn(
            "text", expr("IF(status <> 'ok', text, NULL)")
        )
    ) as parsed:
        write_parsed(parsed, output_dir, fields)
        missing_cols_df = write_table(
            absent_columns(parsed, required_cols),
            f"{output_dir}/tables",
            "absent_columns",
        )
        runs = select_valid_rows(parsed, fields)
        with cached(_score_for_analysis(runs, model, spec)) as scored:
            counts = scored.selectExpr(
                "count(*) AS scored", "count_if(true_label IN (0, 1)) AS labelled"
            )
            counts = write_table(counts, f"{output_dir}/tables", "line_counts")
            tables = _run_analyses(
                model, scored, runs, counts.first().scored, output_dir, spec
            )
    return tables | {"line_counts": counts, "absent_columns": missing_cols_df}


def _score_for_analysis(
    eval_df: DataFrame, model: RankModel, spec: ColumnSpec
) -> DataFrame:
    """Score the non-winners and select only the columns used by the analyses."""
    scored = score_labelled(eval_df, model, spec)
    return scored.select(
        *quote_identifiers(
            dict.fromkeys([*spec.key, *prediction_columns(scored, spec)])
        )
    )


def _run_analyses(
    model: RankModel,
    scored: DataFrame,
    shap_input: DataFrame,
    shap_row_count: int,
    output_dir: str,
    spec: ColumnSpec,
) -> dict[str, DataFrame]:
    """Evaluate cached predictions and compute SHAP values for the ``shap_row_count`` non-winners in ``shap_input``."""
    spark, shap_input = scored.sparkSession, non_winners(shap_input, spec)
    checkpoint_tasks = [
        lambda: reliable_checkpoint(cumulative_score_counts(scored)),
        lambda: reliable_checkpoint(
            summarise_shap(
                ensure_parallelism(shap_input, spec.key),
                model,
                spec.key,
                shap_row_count,
            )
        ),
    ]
    cumulative_counts, shap_summary = run_concurrently(spark, checkpoint_tasks)
    candidates = shap_summary.select(inline("candidates"))
    thresholds = sorted({*SWEEP_THRESHOLDS, model.prob_threshold})
    top_feature_names = top_features(model, DEPENDENCE_FEATURES)
    analyses = {
        "shap_importance": lambda: compute_shap_importance(
            shap_input, model, summary=shap_summary
        ),
        "roc_curve": lambda: roc_curve(scored, totals=cumulative_counts),
        "box_statistics": lambda: box_statistics(scored, totals=cumulative_counts),
        "calibration_bins": lambda: calibration_bins(scored),
        "shap_dependence": lambda: dependence_sample(
            candidates, model, top_feature_names, spec.key, row_count=shap_row_count
        ),
        "importance": lambda: model_importance(spark, model),
        "auc": lambda: roc_auc(scored, totals=cumulative_counts),
        "score_histogram": lambda: score_histogram(scored),
        "threshold_sweep": lambda: threshold_sweep(scored, thresholds=thresholds),
        "classification_report": lambda: classification_report(
            scored, threshold=model.prob_threshold
        ),
        "top_predictions": lambda: top_predictions(scored, spec.key),
    }
    report_writers = {
        "importance": lambda table: write_importance(
            filter_gain_importance(table), output_dir
        ),
        "calibration_bins": lambda table: write_probability_bins(table, output_dir),
    }

    def write_analysis(name: str, analysis: Callable[[], DataFrame]) -> DataFrame:
        table = write_table(analysis(), f"{output_dir}/tables", name)
        if name in report_writers:
            report_writers[name](table)
        return table

    writes = [
        partial(write_analysis, name, analysis) for name, analysis in analyses.items()
    ]
    *tables, _ = run_concurrently(
        spark, [*writes, lambda: write_predictions(scored, output_dir, spec)]
    )
    return dict(zip(analyses, tables))


def summarise_model_analysis(
    tables: dict[str, DataFrame], model: RankModel
) -> DataFrame:
    """Return the key metrics from :func:`analyse_model` as a single row."""

    def get_row_count(split_name: str):
        return (
            tables["split_summary"]
            .filter(col("side") == split_name)
            .select("non_winners")
            .scalar()
        )

    top_shap = tables["shap_importance"].filter("place = 1")
    return (
        tables["threshold_sweep"]
        .filter(col("threshold") == model.prob_threshold)
        .select(
            get_row_count("train").alias("train_rows"),
            get_row_count("test").alias("test_rows"),
            tables["auc"].select("auc").scalar().alias("auc"),
            *("tn", "fp", "fn", "tp"),
            lit(top_features(model, 1)[0]).alias("top_gain_feature"),
            top_shap.select("feature").scalar().alias("top_shap_feature"),
            top_shap.select("mean_abs_shap").scalar().alias("top_shap"),
        )
    )


def summarise_export_analysis(
    tables: dict[str, DataFrame], threshold: float
) -> DataFrame:
    """Return the key metrics from :func:`analyse_exports` in long format: ``section``, ``item`` and ``value``."""

    def unpivot_section(section: str, table: DataFrame, *columns: str) -> DataFrame:
        return select_section(
            section, table.unpivot([], list(columns), "item", "value"), "item", "value"
        )

    def select_section(
        section: str, table: DataFrame, item_col: str, value_col: str
    ) -> DataFrame:
        return table.selectExpr(
            f"'{section}' AS section",
            f"string({item_col}) AS item",
            f"double({value_col}) AS value",
        )

    confusion_counts = tables["threshold_sweep"].filter(col("threshold") == threshold)
    sections = [
        unpivot_section("lines", tables["line_counts"], "scored", "labelled"),
        unpivot_section("metric", tables["auc"], "auc"),
        unpivot_section("metric", confusion_counts, "tn", "fp", "fn", "tp"),
        select_section("bin_rows", tables["calibration_bins"], "bin_no", "row_count"),
        select_section(
            "bin_positive_rate", tables["calibration_bins"], "bin_no", "positive_rate"
        ),
        select_section(
            "gain",
            filter_gain_importance(tables["importance"]),
            "feature",
            "importance",
        ),
        select_section(
            "mean_abs_shap",
            _shap_importance_by_feature(tables),
            "feature",
            "mean_abs_shap",
        ),
    ]
    return reduce(lambda acc, df: acc.union(df), sections)


def _shap_importance_by_feature(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        filter_gain_importance(tables["importance"])
        .select("feature")
        .join(tables["shap_importance"], "feature", "left")
    )
