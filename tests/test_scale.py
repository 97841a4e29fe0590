"""Tests for query plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rankcast.operators.labels import with_gap
from rankcast.plans import evaluation, explanation, prediction, preparation
from rankcast.sources import exports, storage
from rankcast.sources.tables import create_small_dataframe


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_shortcuts(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_share(df, column: str) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_hot_and_null_race_ids_do_not_skew_partitions(spark, without_shortcuts):
    race_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 30 END AS race_id"
    runs_df = spark.range(0, 90_000, 1, 64).selectExpr(
        race_id_expr, "2 AS finish_pos", "id / 10 AS margin"
    )
    assert largest_partition_share(with_gap(runs_df), "gap") < 0.22


def test_large_file_lines_are_distributed_across_partitions(
    spark, without_shortcuts, monkeypatch
):
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", 100_000)
    archive_df = create_small_dataframe(
        spark,
        [(1, "big.csv", b"1\n" * 200_000)],
        "file_id int, file_name string, file_bytes binary",
    )
    assert (
        largest_partition_share(exports.read_archive_lines(archive_df), "text") < 0.22
    )


def test_reading_folder_does_not_shuffle_file_contents(
    spark, tmp_path, without_shortcuts, monkeypatch, plan_of
):
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", 100)
    (tmp_path / "small.csv").write_text("a\n1")
    (tmp_path / "large.csv").write_text("a\n" * 1000)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(exports.read_lines(spark, str(tmp_path)))
    )
    assert not re.search("bytes|content|text|lines", "".join(exchange_inputs))


def test_field_casts_run_outside_lambdas_and_whole_stage_codegen(
    spark, tiny_dir, without_shortcuts, capsys
):
    exports.parse_lines(
        exports.read_lines(spark, f"{tiny_dir}/run_exports.parquet")
    ).explain()
    cast_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "try_cast(" in line
    ]
    assert cast_nodes and not any(
        "try_cast(lambda" in node or re.match(r"[ :+-]*\*\(", node)
        for node in cast_nodes
    )


@pytest.mark.parametrize("query", [prediction.batch_predict, prediction.score_labelled])
def test_scoring_uses_single_arrow_eval_without_shuffle(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan and "jockey" not in plan
    assert "GreaterThan(finish_pos,1)" in plan


@pytest.mark.parametrize(
    "query",
    [
        explanation.shap_values,
        explanation.error_contributions,
        explanation.prediction_reasons,
    ],
)
def test_shap_and_scoring_share_single_python_eval(spark, tiny_dir, plan_of, query):
    assert len(re.findall(r"\) \w+EvalPython", plan_of(query(spark, tiny_dir)))) == 1


def test_date_cutoff_is_pushed_down_to_every_scan(spark, tiny_dir, plan_of):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(preparation.training_table(spark, tiny_dir))
    )
    assert pushed_filters and all(
        "LessThan(race_date" in filters for filters in pushed_filters
    )


def test_top_predictions_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(evaluation.top_predictions(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc,
        evaluation.roc_curve,
        preparation.time_split,
        preparation.group_folds,
    ],
)
def test_windows_run_within_range_partitions_or_over_range_totals(
    spark, tiny_dir, plan_of, query
):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan_of(query(spark, tiny_dir)),
    )
    assert windows and all("_range" in window for window in windows)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_output_folder_is_logged_and_separate_from_checkpoints(spark, caplog):
    with caplog.at_level("INFO", "rankcast"):
        folder = storage.new_output_folder(spark, "report")
    assert (
        folder.startswith(spark.conf.get(storage.OUTPUT_DIR_CONF_KEY))
        and folder in caplog.text
    )
    assert not folder.startswith(storage.get_checkpoint_folder(spark))
