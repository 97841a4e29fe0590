import gc
import json
import math
import pickle
import re
import weakref
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rankcast.jobs.prediction import predict_table
from rankcast.operators import (
    comparison,
    contributions,
    importance,
    scoring,
    series_auc,
)
from rankcast.plans import explanation, models
from rankcast.plans.inputs import load_saved_model, load_training_rows
from rankcast.sources import packages
from rankcast.sources.storage import partition_folder
from rankcast.sources.tables import read_table, create_small_dataframe
from rankcast.spec import Features
from rankcast.trees import ensemble as ensembles
from rankcast.trees.ensemble import Ensemble, Node, Split, node_table
from rankcast.trees.model import RankModel
from rankcast.trees.routing import FeatureBatch, find_leaf_indices
from rankcast.trees.shapley import compute_shap_values as shapley
from tests import plain
from tests.compare import assert_same_rows, collect_records
from tests.made_up import TWO_TREE_MODEL


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        (0, 2, "牝", 40, 0.0, 1.0),
        (1, 2, "牡", 40, 0.5, 1.0),
        (2, 2, "牡 ", 35, math.nan, 1.0),
        (3, 1, None, None, None, None),
    ]
    schema = "id int, finish_pos int, sex string, career_starts int, weight_change double, body_weight double"
    return create_small_dataframe(spark, rows, schema)


def generate_random_tree(rng, feature_names, max_depth):
    """Generate an unbalanced tree that can split on the same feature several times along one path."""
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append(Node(int(rng.integers(1, 50)), rng.normal()))
        if remaining_depth and rng.random() < 0.85:
            feature = rng.choice(feature_names)
            default_left = bool(rng.integers(2))
            categories = (
                tuple(rng.choice(list("abcx"), 2)) if feature == "kind" else None
            )
            split = Split(
                feature,
                0.0 if categories else round(rng.normal(), 1),
                categories,
                default_left,
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = Node(
                nodes[left].cover + nodes[right].cover, 0.0, split, left, right, 1.0
            )
        return node_index

    build_subtree(max_depth)
    return tuple(nodes)


def test_predict_routes_by_threshold_category_and_default_direction(entries):
    scored_df = scoring.predict(entries, TWO_TREE_MODEL, keep_winners=True).orderBy(
        "id"
    )
    assert scored_df.columns == [*entries.columns, "pred_prob", "pred_label"]
    assert [row.pred_prob for row in scored_df.collect()] == pytest.approx(
        plain.sigmoid(np.array([0.3, 0.3, 0.1, 0.5]))
    )
    assert [row.pred_label for row in scored_df.collect()] == [0, 0, 0, 1]


def test_predict_excludes_winners_only_when_finish_pos_is_present(entries):
    assert scoring.predict(entries, TWO_TREE_MODEL).count() == 3
    assert scoring.predict(entries.drop("finish_pos"), TWO_TREE_MODEL).count() == 4


def test_identity_link_returns_raw_score(entries):
    scored_df = scoring.predict(
        entries, replace(TWO_TREE_MODEL, link="identity")
    ).orderBy("id")
    assert [row.pred_prob for row in scored_df.collect()] == pytest.approx(
        [0.3, 0.3, 0.1]
    )


def test_declared_feature_is_required_even_if_unused(entries):
    with pytest.raises(ValueError, match="body_weight"):
        scoring.predict(entries.drop("body_weight"), TWO_TREE_MODEL)


def test_merged_batches_keep_rows_aligned(spark):
    model = RankModel(
        Ensemble(((Node(2, 0.0, Split("x", 2.0), 1, 2), Node(1, 1.0), Node(1, -1.0)),)),
        Features(("x",)),
    )
    scored_df = scoring.predict(
        spark.range(0, 130_001, 1, 1).selectExpr("id % 7 AS x"), model
    )
    assert scored_df.where("pred_label = int(x <= 2)").count() == 130_001


def test_shap_values_match_hand_computed_values(entries):
    shap_rows = (
        contributions.with_shap_values(entries, TWO_TREE_MODEL).orderBy("id").collect()
    )
    expected = [
        [0, 0.2, -0.14, -0.06],
        [0, 0.2, -0.22, 0.02],
        [0, -0.2, 0.21, -0.21],
        [0, -0.2, 0.33, 0.07],
    ]
    np.testing.assert_allclose([row.shap for row in shap_rows], expected, atol=1e-12)
    assert TWO_TREE_MODEL.ensemble.bias == pytest.approx(0.3)


@pytest.mark.parametrize(("seed", "size"), [(0, 1), (1, 7), (2, 400)])
def test_shap_values_match_reference_for_any_batch_size(spark, seed, size):
    rng = np.random.default_rng(seed)
    feature_names = ["u", "v", "w", "x", "kind"]
    trees = (
        generate_random_tree(rng, feature_names, 8),
        generate_random_tree(rng, feature_names, 3),
        (Node(5, 0.25),),
    )
    numeric_values = np.where(
        rng.random((size, 4)) < 0.2, np.nan, rng.normal(size=(size, 4)).round(1)
    )
    rows = pd.DataFrame(numeric_values, columns=feature_names[:4]).assign(
        kind=["a", *rng.choice(["a", "b", "d", None], size - 1)]
    )
    batch = FeatureBatch(pa.RecordBatch.from_pandas(rows))
    nodes = node_table(spark, Ensemble(trees)).toPandas()
    actual = shapley(trees, batch, feature_names)
    np.testing.assert_allclose(
        actual, plain.shapley_values(nodes, rows, feature_names), atol=1e-12
    )
    np.testing.assert_allclose(
        actual.sum(axis=1) + Ensemble(trees).bias, batch.scores(trees), atol=1e-12
    )
    np.testing.assert_array_equal(
        batch.scores(trees), plain.staged_scores(nodes, rows)[-1]
    )


def test_shap_dependence_is_exact_for_sampled_rows(spark, data_dir):
    points = explanation.shap_dependence(spark, data_dir).toPandas()
    runs = pd.read_parquet(f"{data_dir}/race_runs.parquet")
    runs_with_shap = (
        explanation.shap_values(spark, data_dir)
        .toPandas()
        .merge(runs)
        .set_index("row_id")
    )
    gains = (
        pd.read_parquet(f"{data_dir}/tree_nodes.parquet")
        .query("package_name == 'current'")
        .groupby("feature")
        .gain
    )
    assert points.groupby("feature").row_id.nunique().to_dict() == dict.fromkeys(
        gains.sum().nlargest(3).index, 5000
    )
    for feature, feature_points in points.groupby("feature"):
        expected = runs_with_shap.loc[
            feature_points.row_id, [f"shap_{feature}", feature, "finish_pos"]
        ]
        np.testing.assert_allclose(
            feature_points[["shap", "number_value", "colour_value"]],
            expected,
            atol=1e-12,
        )


def test_dependence_sample_supports_categories_and_rejects_unknown_colour_column(
    entries,
):
    points = (
        contributions.dependence_sample(entries, TWO_TREE_MODEL, ["sex"], ["id"])
        .orderBy("id")
        .collect()
    )
    assert [(row.number_value, row.category_value) for row in points][:2] == [
        (None, "牝"),
        (None, "牡"),
    ]
    with pytest.raises(ValueError, match="margin"):
        contributions.dependence_sample(
            entries, TWO_TREE_MODEL, ["sex"], ["id"], colour="margin"
        )


def test_estimated_importance_increases_sample_size_until_within_tolerance(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(contributions, "PILOT_ROWS", 200)
    exact_df = contributions.compute_shap_importance(
        load_training_rows(spark, data_dir), load_saved_model(spark, data_dir, "wide")
    )
    estimates = (
        explanation.approx_shap_importance(spark, data_dir).orderBy("place").collect()
    )
    expected = {row.feature: row.mean_abs_shap for row in exact_df.collect()}
    assert {row.feature: row.mean_abs_shap for row in estimates} == pytest.approx(
        expected, rel=0.05, abs=1e-4
    )
    assert [
        row.place for row in sorted(estimates, key=lambda row: -row.mean_abs_shap)
    ] == list(range(1, 13))
    assert {row.population_rows for row in estimates} == {
        load_training_rows(spark, data_dir).count()
    }


@pytest.mark.parametrize("seed", range(6))
def test_estimated_importance_accounts_for_rare_outlier_leaf(spark, seed):
    outlier_tree = (
        Node(20_000, 0.0, Split("x", 0.5), 1, 2, 1.0),
        Node(1, 10.0),
        Node(19_999, 0.0),
    )
    df = spark.range(200_000).selectExpr("id AS row_id", "id % 20000 AS x")
    estimate_df = contributions.estimate_importance(
        df, RankModel(Ensemble((outlier_tree,)), Features(("x",))), seed=seed
    )
    assert abs(estimate_df.first().mean_abs_shap - 0.001) <= 0.05 * 0.001 + 1e-4


def test_estimated_importance_uses_small_sample_without_outlier_leaves(
    spark, monkeypatch
):
    mean_contributions = contributions.mean_contributions
    sample_sizes = []

    def spy_mean_contributions(rows, model):
        sample_sizes.append(rows.count())
        return mean_contributions(rows, model)

    monkeypatch.setattr(contributions, "mean_contributions", spy_mean_contributions)
    tree = (Node(4, 0.0, Split("x", 0.5), 1, 2, 1.0), Node(1, 1.0), Node(3, 0.0))
    df = spark.range(200_000).selectExpr("id AS row_id", "id % 4 AS x")
    estimate_df = contributions.estimate_importance(
        df, RankModel(Ensemble((tree,)), Features(("x",)))
    )
    assert (
        estimate_df.first().mean_abs_shap == pytest.approx(0.375, rel=0.05)
        and sum(sample_sizes) < 20_000
    )


def test_shap_interactions_match_reference(spark, tiny_dir):
    rows = plain.split_non_winners(pd.read_parquet(f"{tiny_dir}/race_runs.parquet"))[0]
    nodes = pd.read_parquet(f"{tiny_dir}/tree_nodes.parquet").query(
        "package_name == 'current'"
    )
    feature_names = sorted(load_saved_model(spark, tiny_dir, "current").features.names)
    values = plain.compute_coalition_values(nodes, rows, feature_names)

    def compute_mean_abs_interaction(a, b):
        subsets = [subset for subset in values if not subset & {a, b}]
        effects = (
            values[subset | {a, b}]
            - values[subset | {a}]
            - values[subset | {b}]
            + values[subset]
            for subset in subsets
        )
        return abs(
            sum(
                effect / (14 * math.comb(6, len(subset)))
                for effect, subset in zip(effects, subsets)
            )
        ).mean()

    result = explanation.shap_interactions(spark, tiny_dir).orderBy("place").collect()
    expected = [
        (*pair, len(rows), compute_mean_abs_interaction(*pair))
        for pair in combinations(feature_names, 2)
    ]
    expected.sort(key=lambda row: -row[3])
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert [row.mean_abs_interaction for row in result] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


def test_large_tree_traversal_evaluates_few_splits_per_row():
    def make_node(index):
        level = (index + 1).bit_length() - 1
        threshold = (2 * (index + 1 - 2**level) + 1) * 2 ** (9 - level) - 0.5
        return (
            Node(1, 0.0, Split("x", threshold), 2 * index + 1, 2 * index + 2)
            if index < 1023
            else Node(1, index - 1023.0)
        )

    tree = tuple(map(make_node, range(2047)))
    batch = FeatureBatch(pa.record_batch({"x": np.arange(1024.0)}))
    eval_counts = []

    def spy_goes_left(split, rows):
        eval_counts.append(len(left_mask := batch.goes_left(split, rows)))
        return left_mask

    assert (
        find_leaf_indices(tree, spy_goes_left, 1024).tolist() == list(range(1023, 2047))
        and sum(eval_counts) < 40 * 1024
    )
    for ensemble in (Ensemble((tree,)), TWO_TREE_MODEL.ensemble, Ensemble(())):
        assert pickle.loads(pickle.dumps(ensemble)) == ensemble


def test_scored_batch_is_freed_without_garbage_collection():
    batch = FeatureBatch(
        pa.record_batch({"career_starts": [3.0], "weight_change": [2.0], "sex": ["牡"]})
    )
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        batch.scores(TWO_TREE_MODEL.ensemble.trees)
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()


def test_long_series_are_scored_once(spark, tiny_dir, monkeypatch, executed_plans):
    monkeypatch.setattr(series_auc, "MERGED_ROWS", 10)
    comparison.learning_curve(
        read_table(spark, tiny_dir, "race_runs"), TWO_TREE_MODEL.ensemble
    ).collect()
    assert sum("MapInArrow" in plan for plan in executed_plans()) == 1


def test_unused_features_have_zero_importance(spark):
    ranking = (
        importance.model_importance(spark, TWO_TREE_MODEL)
        .orderBy("importance_type", "place")
        .collect()
    )
    assert [(row.feature, row.importance) for row in ranking] == [
        *[
            ("career_starts", 6.0),
            ("weight_change", 4.0),
            ("sex", 1.2),
            ("body_weight", 0.0),
        ],
        *[
            ("career_starts", 1.0),
            ("sex", 1.0),
            ("weight_change", 1.0),
            ("body_weight", 0.0),
        ],
    ]
    assert importance.top_features(TWO_TREE_MODEL, 2) == [
        "career_starts",
        "weight_change",
    ]


def test_learning_curve_is_independent_of_merge_threshold(spark, tiny_dir, monkeypatch):
    runs_df = read_table(spark, tiny_dir, "race_runs")
    ensemble = load_saved_model(spark, tiny_dir, "earlier").ensemble
    expected = collect_records(comparison.learning_curve(runs_df, ensemble))
    monkeypatch.setattr(series_auc, "MERGED_ROWS", 10)
    assert_same_rows(
        collect_records(comparison.learning_curve(runs_df, ensemble)), expected
    )


def test_long_series_are_merged_in_bounded_ranges_without_explode(
    spark, tiny_dir, monkeypatch, executed_plans
):
    runs_df = read_table(spark, tiny_dir, "race_runs")
    ensemble = load_saved_model(spark, tiny_dir, "current").ensemble
    expected = comparison.learning_curve(runs_df, ensemble).collect()
    monkeypatch.setattr(series_auc, "MERGED_ROWS", 256)
    assert sorted(comparison.learning_curve(runs_df, ensemble).collect()) == sorted(
        expected
    )
    assert not any("Generate" in plan for plan in executed_plans())


@pytest.mark.parametrize("rows", [20_000, 200_000])
def test_score_range_sizes_stay_bounded_for_skewed_scores(monkeypatch, rows):
    monkeypatch.setattr(series_auc, "MERGED_ROWS", 3200)
    draws = np.random.default_rng(0).random((3, rows))
    scores = 0.5 + np.where(draws[0] < 0.5, 0.5, draws[1]) * 1e-9
    labels = (draws[2] < 0.2).astype(int)
    cut_points = series_auc.compute_cut_points(
        lambda stride: [(0, scores[::stride])], rows
    )
    (score_counts,) = series_auc.count_scores([(0, scores)], labels, cut_points)
    assert (
        np.bincount(
            score_counts["range_no"], score_counts["score"].value_lengths()
        ).max()
        < 2 * 3200
    )
    assert score_counts["n"].flatten().to_numpy().sum() == rows


def test_save_package_overwrites_previous_package_and_round_trips(
    spark, tiny_dir, entries, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    model = replace(
        TWO_TREE_MODEL, link="identity", best_params={"alpha": 2.5, "num_leaves": 31}
    )
    packages.save_package(
        spark, load_saved_model(spark, tiny_dir, "wide"), str(tmp_path), entries
    )
    packages.save_package(spark, model, str(tmp_path))
    assert packages.load_package(spark, str(tmp_path)) == model
    assert predict_table(entries, str(tmp_path)).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"
    with pytest.raises(ValueError, match="without a vocabulary"):
        packages.load_vocabulary(spark, str(tmp_path))


def test_load_package_applies_defaults_and_validates_edited_manifest(spark, tmp_path):
    packages.save_package(spark, TWO_TREE_MODEL, str(tmp_path))

    def load_with_manifest(**manifest):
        (tmp_path / "manifest.json").write_text(json.dumps(manifest))
        return packages.load_package(spark, str(tmp_path))

    names = TWO_TREE_MODEL.features.names
    assert load_with_manifest(feature_names=names) == RankModel(
        TWO_TREE_MODEL.ensemble, Features(names), 0.5, "sigmoid", {}
    )
    with pytest.raises(ValueError, match="feature_names"):
        load_with_manifest(cat_cols=["sex"])
    with pytest.raises(ValueError, match="3 trees"):
        load_with_manifest(feature_names=names, num_trees=3)


def test_load_package_rejects_partially_overwritten_package(spark, tmp_path):
    packages.save_package(spark, TWO_TREE_MODEL, str(tmp_path))
    old_manifest = (tmp_path / packages.MANIFEST_FILE).read_bytes()
    packages.save_package(
        spark,
        replace(
            TWO_TREE_MODEL, ensemble=Ensemble(TWO_TREE_MODEL.ensemble.trees[:1] * 2)
        ),
        str(tmp_path),
    )
    (tmp_path / packages.MANIFEST_FILE).write_bytes(old_manifest)
    with pytest.raises(ValueError, match="not those of its manifest"):
        packages.load_package(spark, str(tmp_path))


def test_read_ensemble_enforces_node_limit(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "MAX_NODES", 7)
    with pytest.raises(ValueError, match="more than 7 nodes"):
        ensembles.read_ensemble(node_table(spark, TWO_TREE_MODEL.ensemble))


def test_exported_packages_match_registry(spark, awkward_dir, tmp_path):
    summaries = {
        row.package_name: row
        for row in models.package_save(spark, awkward_dir, str(tmp_path)).collect()
    }
    nodes_by_package = pd.read_parquet(f"{awkward_dir}/tree_nodes.parquet").groupby(
        "package_name"
    )
    assert set(summaries) == set(nodes_by_package.groups) - {"nameless", "cut_short"}
    for name, row in summaries.items():
        package_nodes = nodes_by_package.get_group(name)
        model = load_saved_model(spark, awkward_dir, name)
        assert (
            packages.load_package(
                spark, partition_folder(str(tmp_path), "package_name", name)
            )
            == model
        )
        assert (row.num_trees, row.node_count) == (
            package_nodes.tree_no.nunique(),
            len(package_nodes),
        )
        assert row.leaf_abs_sum == pytest.approx(package_nodes.leaf_value.abs().sum())
        assert (tuple(row.feature_names), row.prob_threshold) == (
            model.features.names,
            model.prob_threshold,
        )
        assert row.num_cols == [
            feature for feature in row.feature_names if feature not in row.cat_cols
        ]
        assert row.feature_dtypes == [
            "category" if feature in row.cat_cols else "numeric"
            for feature in row.feature_names
        ]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", row.saved_at)
