import math

import pandas as pd
import pytest

from rankcast.plans import evaluation, models
from rankcast.sources import reports
from rankcast.sources.storage import partition_folder
from rankcast.sources.tables import create_small_dataframe
from tests.compare import read_report_lines


def test_write_predictions_skips_missing_columns_and_overwrites_previous_report(
    spark, tmp_path
):
    rows = [(2**62 + 1, math.nan, 0.25, "dropped"), (None, 0.5, 0.75, "dropped")]
    scored_df = create_small_dataframe(
        spark, rows, "race_id bigint, margin double, pred_prob double, other string"
    )
    (tmp_path / "notes.txt").write_text("kept")
    reports.write_predictions(scored_df.union(scored_df), str(tmp_path))
    reports.write_predictions(scored_df, str(tmp_path))
    files = read_report_lines(tmp_path / reports.PREDICTIONS_FILE)
    assert {lines[0] for lines in files} == {
        "前走レースID(新/馬番無),前走着差タイム,pred_prob"
    }
    assert sorted(line for lines in files for line in lines[1:]) == [
        ",0.5,0.75",
        "4611686018427387905,,0.25",
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_write_predictions_does_not_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / reports.PREDICTIONS_FILE).write_text("kept")
    with pytest.raises(FileExistsError):
        reports.write_predictions(spark.range(1).toDF("pred_prob"), str(tmp_path))
    assert (tmp_path / reports.PREDICTIONS_FILE).read_text() == "kept"


def test_predictions_export_is_partitioned_by_model(spark, tiny_dir, tmp_path):
    evaluation.predictions_export(spark, tiny_dir, str(tmp_path))
    folders = list((tmp_path / reports.PREDICTIONS_FILE).glob("model_tag=*"))
    headers = {lines[0] for folder in folders for lines in read_report_lines(folder)}
    assert len(folders) == 7
    assert headers == {
        "前走レースID(新/馬番無),前走確定着順,前走着差タイム,true_label,pred_prob,pred_label"
    }


def test_calibration_bins_are_written_in_order_with_range_labels(
    spark, data_dir, tmp_path
):
    evaluation.calibration_bins(spark, data_dir, str(tmp_path))
    (lines,) = read_report_lines(
        tmp_path / reports.PROBABILITY_BINS_FILE / "model_tag=cedar"
    )
    assert lines[0] == "prob_bin,count,positive_count,accuracy,bin_center"
    assert lines[1:] == sorted(lines[1:]) and lines[-1].startswith('"(0.700, 0.750]",')


def test_importance_is_written_in_rank_order(spark, tiny_dir, tmp_path):
    ranking_df = models.feature_importance(spark, tiny_dir, str(tmp_path)).where(
        "package_name = 'wide'"
    )
    (lines,) = read_report_lines(
        tmp_path / reports.IMPORTANCE_FILE / "package_name=wide"
    )
    feature_names = [row.feature for row in ranking_df.orderBy("place").collect()]
    assert [line.split(",")[0] for line in lines] == ["feature", *feature_names]


def test_high_confidence_writes_all_selected_rows(spark, data_dir, tmp_path):
    summary = evaluation.high_confidence(spark, data_dir, str(tmp_path)).toPandas()
    written = pd.read_parquet(tmp_path / "confident_predictions")
    assert (
        len(written) == summary.selected_rows.sum() and written.pred_prob.min() == 0.7
    )


def test_partition_folder_prevents_path_traversal():
    assert partition_folder("out", "name", "../../x y") == "out/name=..%2F..%2Fx%20y"
