"""Run a batch job: ``python -m rankcast ingest|recover|train|predict|annotate|analyse|refit ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from rankcast.functions.csv_fields import LENIENT, STRICT
from rankcast.jobs.analysis import analyse_exports, summarise_model_analysis
from rankcast.jobs.ingest import ingest_exports, recover_exports
from rankcast.jobs.prediction import annotate_exports, predict_exports
from rankcast.jobs.promotion import refit_and_promote, get_serving_package
from rankcast.jobs.workflow import run_workflow
from rankcast.learning.params import TrainingBudget
from rankcast.session import build_session
from rankcast.sources.exports import LINE_KEY
from rankcast.spec import (
    CORE_FEATURES,
    DEFAULT_THRESHOLD,
    TRAIN_FRACTION,
    ColumnSpec,
    Features,
)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingested = ingest_exports(
        spark, options.input, options.output, spellings=options.spellings
    )
    ingested.lines.groupBy("status").count().show()


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    recover_exports(spark, options.input, options.output).lines.groupBy(
        "status"
    ).count().show()


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    features = Features.of(options.numeric, options.categorical)
    eval_args = (options.train_share, options.threshold)
    result = run_workflow(
        spark,
        options.input,
        options.output,
        features,
        _budget_from_options(options),
        *eval_args,
        options.spellings,
    )
    summarise_model_analysis(result.tables, result.fitted.model).show(
        vertical=True, truncate=False
    )


def _run_scoring(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    result = job(
        spark, options.input, options.package, options.output, options.spellings
    )
    print(
        f"Scored {result.predictions.count()} lines and set aside {result.quarantine.count()}"
    )


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = analyse_exports(
        spark,
        options.input,
        options.package,
        options.output,
        spellings=options.spellings,
    )
    tables["auc"].show()


def _run_refit(spark: SparkSession, options: argparse.Namespace) -> None:
    df = spark.read.parquet(options.input)
    spec = ColumnSpec(key=tuple(options.key))
    result = refit_and_promote(
        df, options.package, options.output, _budget_from_options(options), spec=spec
    )
    print(
        f"The saved model's AUC is {result.saved_auc} and the refit's {result.refit_auc}"
    )
    print(f"Serving {get_serving_package(spark, options.output)}")


def _budget_from_options(options: argparse.Namespace) -> TrainingBudget:
    return TrainingBudget(
        **{
            name: getattr(options, name)
            for name in asdict(TrainingBudget())
            if name in options
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankcast")
    subparsers = parser.add_subparsers(required=True)

    def add_job(
        name: str,
        handler: Callable,
        description: str,
        input_help: str = "a folder of CSV exports, or a .parquet archive",
    ):
        job = subparsers.add_parser(name, help=description, description=description)
        job.add_argument("--input", required=True, help=input_help)
        job.add_argument("--output", required=True, help="the folder for the results")
        job.set_defaults(run=handler)
        return job

    ingest = add_job(
        "ingest", _run_ingest, "Turn exports into a typed table and a quarantine."
    )
    add_job(
        "recover", _run_recover, "Win back the lines that a strict ingest sets aside."
    )
    train = add_job("train", _run_train, "Tune, fit, save and analyse a model.")
    predict = add_job(
        "predict",
        partial(_run_scoring, predict_exports),
        "Score exports with a saved model.",
    )
    annotate = add_job(
        "annotate",
        partial(_run_scoring, annotate_exports),
        "Hand exports back with their predictions.",
    )
    analyse = add_job(
        "analyse", _run_analysis, "Judge and explain a saved model on labelled exports."
    )
    refit = add_job(
        "refit",
        _run_refit,
        "Refit a saved model, and serve the better one.",
        "a Parquet table of runs",
    )

    for job in (ingest, train, predict, annotate, analyse):
        lenient_kwargs = {
            "action": "store_const",
            "const": LENIENT,
            "default": STRICT,
            "dest": "spellings",
        }
        job.add_argument(
            "--lenient",
            **lenient_kwargs,
            help="also accept 1.0, 2024-1-5, 2024/1/5 and full-width digits",
        )
    for job in (predict, annotate, analyse, refit):
        job.add_argument("--package", required=True, help="the model's package folder")
    for job, names in (
        (train, asdict(TrainingBudget())),
        (refit, ("rounds", "patience", "seed")),
    ):
        for name in names:
            job.add_argument(
                f"--{name}",
                type=int,
                default=getattr(TrainingBudget, name),
                help="default: %(default)s",
            )
    feature_help = "column names of the standard fields, or headers of further ones"
    train.add_argument(
        "--numeric", nargs="*", default=CORE_FEATURES.numeric, help=feature_help
    )
    train.add_argument(
        "--categorical", nargs="*", default=CORE_FEATURES.categorical, help=feature_help
    )
    train.add_argument(
        "--train-share", type=float, default=TRAIN_FRACTION, help="default: %(default)s"
    )
    train.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="default: %(default)s",
    )
    refit.add_argument(
        "--key",
        nargs="+",
        default=LINE_KEY,
        help="what identifies a row; default: %(default)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankcast").setLevel(logging.INFO)
    options.run(build_session(), options)


if __name__ == "__main__":
    main()
