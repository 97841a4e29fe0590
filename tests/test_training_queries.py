"""Test the training queries by rescoring with their saved trees and evaluating on holdout data."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rankcast.learning.params import TrainingBudget
from rankcast.plans import previews, training
from rankcast.plans.inputs_sql import TRAIN_TEST_CTE
from rankcast.spec import CATEGORIES
from tests import plain
from tests.compare import connect

GOOD_AUC = 0.65


@pytest.fixture(scope="module")
def runs(data_dir):
    return pd.read_parquet(f"{data_dir}/race_runs.parquet")


@pytest.fixture(scope="module")
def fitted_rows(runs):
    return plain.assign_soft_labels(plain.split_non_winners(runs)[0]).sort_values(
        "row_id"
    )


@pytest.fixture(scope="module")
def holdout(runs):
    return plain.split_non_winners(runs)[1].sort_values("row_id")


def score_with_saved_model(model_dir, df):
    return plain.staged_scores(pd.read_parquet(model_dir / "trees"), df)


def test_fitted_values_match_saved_model_scores(
    spark, data_dir, runs, fitted_rows, tmp_path
):
    result = (
        training.boosted_fit(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    np.testing.assert_allclose(result.y_soft, fitted_rows.y_soft)
    np.testing.assert_allclose(
        result.raw_score, score_with_saved_model(tmp_path, fitted_rows)[-1]
    )
    assert ((result.y_soft - result.raw_score) ** 2).mean() < 0.9 * result.y_soft.var()
    report = json.loads((tmp_path / "fit_report.json").read_text())
    assert report["rows_without_soft_label"] == len(
        plain.split_non_winners(runs)[0]
    ) - len(fitted_rows)


def test_regularised_nodes_have_expected_cover_gain_and_leaf_value(spark, awkward_dir):
    train_df = plain.assign_soft_labels(
        plain.split_non_winners(pd.read_parquet(f"{awkward_dir}/race_runs.parquet"))[0]
    )
    nodes = training.regularised_fit(
        spark, awkward_dir, budget=TrainingBudget(rounds=4)
    ).toPandas()
    prior_scores = [train_df.y_soft.mean(), *plain.staged_scores(nodes, train_df)]
    for tree_no, tree in nodes.groupby("tree_no"):
        node_masks, residuals = (
            plain.members(tree, train_df),
            (train_df.y_soft - prior_scores[tree_no]).to_numpy(),
        )
        thresholded_sums = {
            node_no: mask @ residuals - np.clip(mask @ residuals, -0.1, 0.1)
            for node_no, mask in node_masks.items()
        }
        node_scores = {
            node_no: thresholded_sums[node_no] ** 2 / (mask.sum() + 1)
            for node_no, mask in node_masks.items()
        }
        depths = {0: 0}
        for node in tree.itertuples():
            assert node.cover == node_masks[node.node_no].sum() >= 20
            if node.node_kind == "leaf":
                expected_value = (
                    prior_scores[0] if tree_no == 0 else 0
                ) + 0.1 * thresholded_sums[node.node_no] / (node.cover + 1)
                assert node.leaf_value == pytest.approx(expected_value, abs=1e-10)
            else:
                depths[node.left_child] = depths[node.right_child] = (
                    depths[node.node_no] + 1
                )
                expected_gain = (
                    node_scores[node.left_child]
                    + node_scores[node.right_child]
                    - node_scores[node.node_no]
                )
                assert 0 < node.gain == pytest.approx(expected_gain)
        assert len(tree) <= 61 and max(depths.values()) <= 6
    assert nodes.groupby("feature").threshold.nunique().max() < 63
    assert not nodes[nodes.node_kind == "category"].default_left.any()


def test_bagged_fit_samples_rows_every_two_trees_and_features_per_tree(
    spark, data_dir, fitted_rows, tmp_path
):
    trees = training.bagged_fit(spark, data_dir, str(tmp_path)).toPandas()
    assert set(trees.fit_rows) == {len(fitted_rows)}
    assert (
        trees.bag_rows[::2].tolist() == trees.bag_rows[1::2].tolist()
        and trees.bag_rows.nunique() == 5
    )
    assert (
        abs(trees.bag_rows - 0.8 * len(fitted_rows)) < 2 * len(fitted_rows) ** 0.5
    ).all()
    for tree in trees.itertuples():
        assert len(tree.offered_features) == 6 and set(tree.used_features) <= set(
            tree.offered_features
        )
    assert trees.offered_features.map(tuple).nunique() > 1
    mse_by_round = (
        (score_with_saved_model(tmp_path, fitted_rows) - fitted_rows.y_soft.to_numpy())
        ** 2
    ).mean(axis=1)
    np.testing.assert_allclose(trees.train_mse, mse_by_round)
    assert (np.diff(mse_by_round) < 0).all() and mse_by_round[
        -1
    ] < 0.93 * fitted_rows.y_soft.var()


def test_early_stopping_curve_matches_holdout_auc(spark, data_dir, holdout, tmp_path):
    curve = previews.early_stopped_fit(spark, data_dir, str(tmp_path)).toPandas()
    aucs = [
        plain.auc(holdout.next_top3, scores)
        for scores in score_with_saved_model(tmp_path, holdout)
    ]
    assert (
        curve.round_no[curve.is_best].tolist()
        == [len(aucs)]
        == [curve.watch_auc.argmax() + 1]
    )
    assert (
        curve.watch_auc[: len(aucs)].tolist() == pytest.approx(aucs)
        and aucs[-1] > GOOD_AUC
    )


def test_holdout_auc_matches_returned_predictions(spark, data_dir, holdout, tmp_path):
    result = (
        previews.holdout_evaluation(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    np.testing.assert_allclose(
        result.pred_prob, plain.sigmoid(score_with_saved_model(tmp_path, holdout)[-1])
    )
    (auc,) = result.test_auc.unique()
    assert (
        GOOD_AUC < auc == pytest.approx(plain.auc(holdout.next_top3, result.pred_prob))
    )


def test_final_fit_scans_source_table_at_most_four_times(
    spark, tiny_dir, executed_plans
):
    previews.holdout_evaluation(spark, tiny_dir).collect()
    assert "".join(executed_plans()).count("race_runs.parquet") <= 4


def test_holdout_data_does_not_leak_into_model(spark, tiny_dir, tmp_path):
    perturbation_sql = f"""WITH {TRAIN_TEST_CTE} SELECT * REPLACE (
        CASE side WHEN 'test' THEN 1 - next_top3 ELSE next_top3 END AS next_top3,
        CASE side WHEN 'test' THEN margin - 9 ELSE margin END AS margin,
        CASE side WHEN 'test' THEN body_weight + 77 ELSE body_weight END AS body_weight) FROM sided"""
    pq.write_table(
        connect(tiny_dir).sql(perturbation_sql).to_arrow_table(),
        tmp_path / "race_runs.parquet",
    )
    for source_dir, output_name in ((tiny_dir, "original"), (str(tmp_path), "altered")):
        training.holdout_evaluation(
            spark, source_dir, str(tmp_path / output_name), TrainingBudget(rounds=2)
        )
    pd.testing.assert_frame_equal(
        *(
            pd.read_parquet(tmp_path / name / "trees")
            for name in ("original", "altered")
        )
    )


def test_unseen_categories_are_counted_and_scored_as_missing(
    spark, data_dir, fitted_rows, holdout, tmp_path
):
    result = (
        training.many_category_fit(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    unseen_masks = {
        name: holdout[name].notna() & ~holdout[name].isin(fitted_rows[name])
        for name in CATEGORIES
    }
    masked_df = holdout.assign(
        **{name: holdout[name].mask(unseen_masks[name]) for name in CATEGORIES}
    )
    assert (
        result.unseen_values.tolist() == sum(unseen_masks.values()).tolist()
        and result.unseen_values.any()
    )
    np.testing.assert_allclose(
        result.pred_prob, plain.sigmoid(score_with_saved_model(tmp_path, masked_df)[-1])
    )
    assert plain.auc(result.true_label, result.pred_prob) > GOOD_AUC


def test_cross_validation_folds_are_grouped_by_race_and_balanced(
    spark, data_dir, fitted_rows
):
    result = previews.cross_validate(spark, data_dir).toPandas()
    assert sorted(result.row_id) == fitted_rows.row_id.tolist()
    assert (result.groupby("race_id").fold.nunique() == 1).all() and np.ptp(
        result.fold.value_counts()
    ) <= 2
    aucs = [
        plain.auc(fold_df.true_label, fold_df.pred_prob)
        for _, fold_df in result.groupby("fold")
    ]
    assert result.groupby("fold").fold_auc.max().tolist() == pytest.approx(aucs)
    assert len(aucs) == 5 and GOOD_AUC < result.cv_auc[0] == pytest.approx(
        np.mean(aucs)
    )


def test_soft_and_binary_targets_are_evaluated_on_same_holdout(
    spark, data_dir, holdout
):
    result = training.soft_versus_binary_fit(spark, data_dir).toPandas()
    assert set(result.target) == {"soft", "binary"} and result.test_auc.nunique() == 2
    for _, target_df in result.groupby("target"):
        assert sorted(target_df.row_id) == holdout.row_id.tolist()
        assert (
            GOOD_AUC
            < target_df.test_auc.max()
            == pytest.approx(plain.auc(target_df.true_label, target_df.pred_prob))
        )


def test_backtest_scores_each_year_with_model_trained_on_prior_years(
    spark, data_dir, runs
):
    result = training.walk_forward_backtest(spark, data_dir).toPandas()
    race_year = pd.to_datetime(runs.race_date).dt.year
    assert set(result.test_year) == {2022, 2023, 2024}
    for test_year, year_df in result.groupby("test_year"):
        assert set(year_df.row_id) == set(
            runs.row_id[(race_year == test_year) & (runs.finish_pos > 1)]
        )
        assert set(year_df.fit_rows) == {
            len(plain.assign_soft_labels(runs[race_year < test_year]))
        }
        assert (
            GOOD_AUC
            < year_df.year_auc.max()
            == pytest.approx(plain.auc(year_df.true_label, year_df.pred_prob))
        )


def test_backtest_returns_no_rows_for_single_year(spark, tiny_dir, tmp_path):
    single_year_table = (
        connect(tiny_dir)
        .sql("FROM race_runs WHERE year(race_date) = 2020")
        .to_arrow_table()
    )
    pq.write_table(single_year_table, tmp_path / "race_runs.parquet")
    assert training.walk_forward_backtest(spark, str(tmp_path)).collect() == []
