"""Tests that the analysis jobs avoid redundant scans and recomputation, regardless of the input data."""

import re

import pytest

from rankcast.jobs.analysis import analyse_exports, analyse_model
from rankcast.operators.contributions import (
    compute_shap_importance,
    summarise_shap,
    dependence_sample,
)
from rankcast.operators.labels import non_winners
from rankcast.operators.splits import split_by_time
from rankcast.sources.exports import LINE_KEY
from rankcast.sources.packages import save_package
from tests.compare import assert_same_rows, collect_records
from tests.made_up import HEADER, VALID_CSV_LINE, TWO_TREE_MODEL

TOP_FEATURES = ["career_starts", "weight_change", "sex"]


@pytest.fixture
def runs(spark, tmp_path):
    """Return synthetic runs with nulls in every column and every row duplicated."""
    column_exprs = {
        "row_id": "id",
        "race_id": "id DIV 8",
        "race_date": "date_add(DATE '2020-01-01', int(id DIV 80))",
        "finish_pos": "int(id % 8)",
        "margin": "id % 8 / 10",
        "body_weight": "double(440 + id % 60)",
        "weight_change": "double(id % 5 - 2)",
        "career_starts": "double(id % 70)",
        "sex": "IF(id % 3 = 0, '牡', '牝')",
        "next_top3": "int(id % 7 < 2)",
    }
    nullable_exprs = [
        f"IF(id % 41 = {i}, NULL, {expr}) AS {name}"
        for i, (name, expr) in enumerate(column_exprs.items())
    ]
    df = spark.range(0, 8000, 1, 1).selectExpr(*nullable_exprs)
    df.union(df).write.parquet(str(tmp_path / "runs"))
    return spark.read.parquet(str(tmp_path / "runs"))


def test_scores_are_counted_and_ranked_in_one_query(runs, tmp_path, executed_plans):
    analyse_model(TWO_TREE_MODEL, split_by_time(runs), str(tmp_path / "out"))
    group_by_score_pattern = re.compile(r"Keys \[\d+\]: \[.*\b(score|pred_prob)#\d+\]")
    assert (
        sum(bool(group_by_score_pattern.search(plan)) for plan in executed_plans()) == 1
    )


def count_scanning_queries(path, plans: list[str]) -> int:
    """Count the queries that scan the table at ``path``, excluding those that read its cached predictions."""
    return sum(f"{path}]" in plan and "InMemoryTableScan" not in plan for plan in plans)


@pytest.mark.parametrize("copies", [0, 3000])
def test_parsed_lines_are_not_rescanned_after_write(
    spark, tmp_path, executed_plans, copies
):
    # Synthetic input: a winner, a line with no position, a malformed line, and duplicates with and without a label.
    lines = [HEADER, ",,1", ",", "bad", *[VALID_CSV_LINE, ",,2"] * copies]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text("\n".join(lines), encoding="cp932")
    save_package(spark, TWO_TREE_MODEL, str(tmp_path / "model"))
    tables = analyse_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "model"), str(tmp_path / "out")
    )
    assert count_scanning_queries(tmp_path / "out" / "runs", executed_plans()) == 0
    assert [
        line.text
        for line in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    ] == ["bad"]
    assert collect_records(tables["line_counts"]) == [
        {"scored": 2 * copies, "labelled": copies}
    ]
    non_winners_df = non_winners(spark.read.parquet(str(tmp_path / "out" / "runs")))
    expected = dependence_sample(non_winners_df, TWO_TREE_MODEL, TOP_FEATURES, LINE_KEY)
    assert_same_rows(
        collect_records(tables["shap_dependence"]), collect_records(expected)
    )


@pytest.mark.parametrize("train_share", [0.0, 0.1, 0.7])
def test_training_rows_are_scanned_once_for_shap(
    runs, tmp_path, executed_plans, train_share
):
    split = split_by_time(runs, train_share=train_share)
    split_scan_count = count_scanning_queries(tmp_path / "runs", executed_plans())
    tables = analyse_model(TWO_TREE_MODEL, split, str(tmp_path / "out"))
    assert (
        count_scanning_queries(tmp_path / "runs", executed_plans()) - split_scan_count
        == 2
    )
    expected = dependence_sample(non_winners(split.train), TWO_TREE_MODEL, TOP_FEATURES)
    assert_same_rows(
        collect_records(tables["shap_dependence"]), collect_records(expected)
    )
    expected = compute_shap_importance(non_winners(split.train), TWO_TREE_MODEL)
    assert_same_rows(
        collect_records(tables["shap_importance"]), collect_records(expected)
    )


def test_shap_summary_retains_only_sample_candidates(runs):
    summary = summarise_shap(runs, TWO_TREE_MODEL, ["row_id"], 16_000, size=100, seed=7)
    candidates = summary.selectExpr("inline(candidates)")
    assert 100 <= candidates.count() < 1000
    sample = dependence_sample(
        candidates, TWO_TREE_MODEL, TOP_FEATURES, size=100, seed=7, row_count=16_000
    )
    assert_same_rows(
        collect_records(sample),
        collect_records(
            dependence_sample(runs, TWO_TREE_MODEL, TOP_FEATURES, size=100, seed=7)
        ),
    )
