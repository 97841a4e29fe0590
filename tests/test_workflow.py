import json

import numpy as np
import pandas as pd
import pytest

from rankcast import __main__ as command_line
from rankcast.plans import previews, workflows
from rankcast.sources import reports
from rankcast.sources.exports import FIELDS
from rankcast.spec import CORE_FEATURES
from tests import plain
from tests.compare import read_report_lines
from tests.made_up import generate_races
from tests.plain import read_archived_exports, expected_lines


def test_full_workflow_saves_model_and_reports_from_exports(spark, data_dir, tmp_path):
    key_cols = ["file_id", "line_no"]
    result = (
        previews.full_workflow(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(key_cols)
    )
    train_df, test_df = plain.split_non_winners(
        pd.DataFrame(expected_lines(read_archived_exports(data_dir))).query(
            "status == 'ok'"
        ),
        key_cols,
    )
    test_df = test_df.sort_values(key_cols)
    np.testing.assert_array_equal(result[key_cols], test_df[key_cols])
    raw_scores = plain.staged_scores(
        pd.read_parquet(tmp_path / "model" / "trees"), test_df
    )[-1]
    np.testing.assert_allclose(result.pred_prob, plain.sigmoid(raw_scores))

    tables = {
        path.name: pd.read_parquet(path) for path in (tmp_path / "tables").glob("*/")
    }
    assert len(tables) == 14 and all(len(table) for table in tables.values())
    assert (
        0.62
        < tables["auc"].auc[0]
        == pytest.approx(plain.auc(test_df.next_top3, raw_scores))
    )
    assert tables["split_summary"].set_index("side").non_winners.to_dict() == {
        "train": len(train_df),
        "test": len(test_df),
    }
    assert sum(
        len(lines) - 1
        for lines in read_report_lines(tmp_path / reports.PREDICTIONS_FILE)
    ) == len(test_df)
    assert [
        len(lines) for lines in read_report_lines(tmp_path / reports.IMPORTANCE_FILE)
    ] == [9]
    assert len(read_report_lines(tmp_path / reports.PROBABILITY_BINS_FILE)) == 1
    manifest = json.loads((tmp_path / "model" / "manifest.json").read_text())
    assert manifest["best_params"] == json.loads(
        (tmp_path / "best_parameters.json").read_text()
    )
    assert (
        manifest["prob_threshold"] == 0.5
        and len(pd.read_parquet(tmp_path / "trial_history")) == 2
    )


def test_analyses_saved_package_on_labelled_exports(spark, tiny_dir, tmp_path):
    required_headers = {
        field.header
        for field in FIELDS
        if field.name not in ("race_id", "race_date", "margin")
    }
    valid_exports = [
        lines
        for header, lines in map(
            plain.read_export, read_archived_exports(tiny_dir).values()
        )
        if required_headers <= set(header)
    ]
    non_winners_df = pd.DataFrame(
        [record for lines in valid_exports for record in lines.values() if record]
    ).query("finish_pos > 1")
    nodes = pd.read_parquet(f"{tiny_dir}/tree_nodes.parquet").query(
        "package_name == 'current'"
    )
    labelled_df = non_winners_df.assign(
        prob=plain.sigmoid(plain.staged_scores(nodes, non_winners_df)[-1])
    ).query("next_top3 in (0, 1)")
    confusion_counts = np.bincount(
        (2 * labelled_df.next_top3 + (labelled_df.prob >= 0.5)).astype(int), minlength=4
    )
    labels_by_bin = labelled_df.groupby(
        pd.cut(labelled_df.prob, 10, labels=False)
    ).next_top3
    feature_names = list(CORE_FEATURES.names)
    expected = {
        "lines": {"scored": len(non_winners_df), "labelled": len(labelled_df)},
        "metric": {
            "auc": plain.auc(labelled_df.next_top3, labelled_df.prob),
            **dict(zip(("tn", "fp", "fn", "tp"), confusion_counts)),
        },
        "bin_rows": labels_by_bin.size(),
        "bin_positive_rate": labels_by_bin.mean(),
        "gain": nodes.groupby("feature")
        .gain.sum()
        .reindex(feature_names, fill_value=0),
        "mean_abs_shap": dict(
            zip(
                feature_names,
                abs(plain.shapley_values(nodes, non_winners_df, feature_names)).mean(
                    axis=0
                ),
            )
        ),
    }
    result = workflows.analyse_package_on_exports(
        spark, tiny_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row[:2]: row.value for row in result} == pytest.approx(
        {
            (section, str(item)): value
            for section, items in expected.items()
            for item, value in items.items()
        }
    )
    assert sum(
        len(lines) - 1
        for lines in read_report_lines(tmp_path / reports.PREDICTIONS_FILE)
    ) == len(non_winners_df)
    assert read_report_lines(tmp_path / reports.IMPORTANCE_FILE) and read_report_lines(
        tmp_path / reports.PROBABILITY_BINS_FILE
    )


def test_cli_trains_and_predicts_with_extra_feature_columns(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    runs = (
        generate_races(150)
        .round(3)
        .astype({"next_top3": "Int32"})
        .assign(day=lambda df: 20200101 + df.race_id // 6)
    )
    headers = {
        "race_id": "前走レースID(新/馬番無)",
        "day": "前走日付",
        "finish_pos": "前走確定着順",
        "margin": "前走着差タイム",
        "age": "キャリア",
        "speed": "上り3F.(秒)",
        "stable": "owner's stable",
    }
    (tmp_path / "in").mkdir()
    runs.rename(columns=headers).to_csv(
        tmp_path / "in" / "runs.csv", index=False, encoding="cp932"
    )

    def run_cli(job: str, *options: str) -> str:
        command_line.main(
            [job, f"--input={tmp_path / 'in'}", f"--output={tmp_path / job}", *options]
        )
        return capsys.readouterr().out

    feature_args = [
        "--numeric",
        "career_starts",
        "上り3F.(秒)",
        "--categorical",
        "owner's stable",
    ]
    assert "missing_columns| 1200" in run_cli("ingest")
    assert "上り3F.(秒)" in run_cli(
        "train",
        *feature_args,
        "--trials=1",
        "--rounds=2",
        "--folds=2",
        "--threshold=0.55",
    )
    assert (
        json.loads((tmp_path / "train" / "model" / "manifest.json").read_text())[
            "prob_threshold"
        ]
        == 0.55
    )
    package_arg = f"--package={tmp_path / 'train' / 'model'}"
    for job in ("predict", "annotate"):
        assert "Scored 1050 lines and set aside 0" in run_cli(
            job, package_arg, "--lenient"
        )
    assert "auc" in run_cli("analyse", package_arg)
    assert "served/000001" in run_cli(
        "refit", package_arg, f"--input={tmp_path / 'train' / 'runs'}", "--rounds=1"
    )
