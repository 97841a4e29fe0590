import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from rankcast.learning import binning, passes, stumps
from rankcast.learning.block import FitRequest
from rankcast.learning.booster import boost
from rankcast.learning.estimator import SoftLabelBooster
from rankcast.learning.fitting import fit_model
from rankcast.learning.params import TrainingBudget, Metric, Hyperparameters, TreeParams
from rankcast.learning.stumps import fit_stumps, stump_table
from rankcast.learning.training import prepare_training
from rankcast.operators import batches, series_auc
from rankcast.operators.labels import soft_target
from rankcast.operators.roc import roc_auc
from rankcast.operators.scoring import score_labelled
from rankcast.spec import ColumnSpec, Features
from rankcast.trees import routing
from rankcast.trees.ensemble import Ensemble, node_table
from tests import plain
from tests.compare import assert_same_rows, collect_records
from tests.made_up import SPEC, to_spark_df, generate_races

SAMPLING_PARAMS = TreeParams(
    num_leaves=6, feature_fraction=0.75, bagging_fraction=0.7, bagging_freq=2
)


@pytest.fixture(scope="module")
def training(spark):
    return prepare_training(to_spark_df(spark, generate_races()), SPEC)


def grow_leaves_best_first(
    rows: pd.DataFrame, residuals: np.ndarray, params: TreeParams
) -> list[np.ndarray]:
    """Grow one tree leaf-wise, trying every threshold, missing-value direction and category subset."""
    numeric_splits = [
        (rows[name] <= threshold) | (rows[name].isna() & missing_left)
        for name in SPEC.features.numeric
        for threshold in rows[name].dropna().unique()
        for missing_left in (False, True)
    ]
    numeric_splits = np.array(numeric_splits)

    def score_leaf(mask):
        return np.maximum(abs(mask @ residuals) - params.lambda_l1, 0) ** 2 / (
            mask.sum(-1) + params.lambda_l2
        )

    def find_best_split(leaf_mask, depth):
        category_counts = rows.stable[leaf_mask].value_counts()
        frequent_categories = category_counts.index[category_counts >= 100]
        categorical_splits = [
            rows.stable.isin(subset)
            for size in range(1, 6)
            for subset in combinations(frequent_categories, size)
        ]
        candidates = np.array([*numeric_splits, *categorical_splits])
        left = candidates & leaf_mask
        right = ~candidates & leaf_mask
        meets_min_size = (
            np.minimum(left.sum(1), right.sum(1)) >= params.min_data_in_leaf
        )
        gains = (
            (score_leaf(left) + score_leaf(right) - score_leaf(leaf_mask))
            * meets_min_size
            * (depth != params.max_depth)
        )
        return (
            gains.max(),
            depth,
            leaf_mask,
            left[gains.argmax()],
            right[gains.argmax()],
        )

    leaves = [find_best_split(np.ones(len(rows), bool), 0)]
    while len(leaves) < params.num_leaves and leaves[-1][0] > 0:
        _, depth, _, *children = leaves.pop()
        leaves = sorted(
            [*leaves, *(find_best_split(child, depth + 1) for child in children)],
            key=lambda leaf: leaf[0],
        )
    return [leaf[2] for leaf in leaves]


def test_trees_match_exhaustive_best_first_growth(spark, training):
    rows = plain.assign_soft_labels(generate_races())
    param_sets = [
        TreeParams(num_leaves=9, lambda_l2=1.0, min_data_in_leaf=30),
        TreeParams(
            num_leaves=12, max_depth=4, lambda_l1=0.5, lambda_l2=5.0, learning_rate=0.5
        ),
    ]
    fits = boost(
        training,
        [FitRequest(params=params) for params in param_sets],
        TrainingBudget(rounds=2),
    )
    for params, fit in zip(param_sets, fits):
        expected = np.full(len(rows), rows.y_soft.mean())
        staged_scores = plain.staged_scores(
            node_table(spark, fit.ensemble).toPandas(), rows
        )
        for scores, mse in zip(staged_scores, fit.train_mse, strict=True):
            residuals = rows.y_soft.to_numpy() - expected
            for leaf_mask in grow_leaves_best_first(rows, residuals, params):
                residual_sum = residuals[leaf_mask].sum()
                thresholded_sum = math.copysign(
                    max(abs(residual_sum) - params.lambda_l1, 0), residual_sum
                )
                expected[leaf_mask] += (
                    params.learning_rate
                    * thresholded_sum
                    / (leaf_mask.sum() + params.lambda_l2)
                )
            np.testing.assert_allclose(scores, expected, atol=1e-9)
            assert mse == pytest.approx(((rows.y_soft - scores) ** 2).mean())


def test_every_tree_parameter_takes_effect(training):
    overrides = {
        "learning_rate": 0.2,
        "num_leaves": 7,
        "min_data_in_leaf": 400,
        "feature_fraction": 0.25,
        "bagging_fraction": 0.9,
        "bagging_freq": 1,
        "lambda_l1": 1.0,
        "lambda_l2": 1.0,
        "max_depth": 2,
        "max_bin": 3,
    }
    param_sets = [
        SAMPLING_PARAMS,
        *(
            replace(SAMPLING_PARAMS, **{name: value})
            for name, value in overrides.items()
        ),
    ]
    fits = boost(
        training,
        [FitRequest(params=params) for params in param_sets],
        TrainingBudget(rounds=2),
    )
    assert len({fit.ensemble for fit in fits}) == len(param_sets)


def test_large_input_code_paths_produce_identical_model(spark, training, monkeypatch):
    hyperparams = Hyperparameters(trees=SAMPLING_PARAMS)
    budget = TrainingBudget(rounds=5)
    baseline_fit = fit_model(training, hyperparams, budget).fit
    monkeypatch.setattr(passes, "LARGEST_TASK", 600)
    monkeypatch.setattr(passes, "DIRECTLY_SUMMED_TASKS", 2)
    monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(passes, "REPLAYED_NODES", 1)
    monkeypatch.setattr(binning, "FETCHED_VALUES", 10)
    monkeypatch.setattr(routing, "SMALL_SUBTREE_NODES", 3)
    monkeypatch.setattr(series_auc, "MERGED_ROWS", 10)
    shuffled_df = to_spark_df(
        spark, generate_races().sample(frac=1, random_state=1)
    ).repartition(3)
    large_input_fit = fit_model(
        prepare_training(shuffled_df, SPEC), hyperparams, budget
    ).fit
    assert large_input_fit.trees == baseline_fit.trees
    assert large_input_fit.watch_auc == baseline_fit.watch_auc
    assert large_input_fit.train_mse == pytest.approx(baseline_fit.train_mse)


def test_distributed_split_search_matches_collected_histograms(training, monkeypatch):
    empty_bag_params = TreeParams(bagging_fraction=1e-9, bagging_freq=1)
    param_sets = [
        SAMPLING_PARAMS,
        TreeParams(num_leaves=12, max_depth=4, lambda_l1=0.5),
        empty_bag_params,
    ]
    requests = [FitRequest(params=params) for params in param_sets]
    budget = TrainingBudget(rounds=2)
    driver_fits = boost(training, requests, budget)
    monkeypatch.setattr(passes, "FETCHED_CELLS", 100)
    monkeypatch.setattr(passes, "LARGEST_TASK", 2000)
    monkeypatch.delattr(passes.BlockTable, "histograms")
    distributed_fits = boost(training, requests, budget)
    assert [fit.trees for fit in distributed_fits] == [fit.trees for fit in driver_fits]
    assert any(
        node.split and node.split.categories
        for tree in distributed_fits[1].trees
        for node in tree
    )


def test_task_reads_blocks_in_bounded_arrow_batches(spark):
    runs = spark.range(600_000).selectExpr(
        "id AS row_id",
        "id DIV 10 AS race_id",
        "2 AS finish_pos",
        "0D AS margin",
        "0 AS next_top3",
        "id % 9 AS age",
    )
    packed = passes.pack(
        prepare_training(runs, ColumnSpec(features=Features(("age",)))), 1
    )
    packed = packed._replace(blocks=packed.blocks.coalesce(1), tasks=1)
    spark.conf.unset(batches.ARROW_BATCH_SETTING)
    with passes.BlockTable(packed, [FitRequest()]):
        batch_sizes = packed.blocks.mapInArrow(
            lambda batch_iter: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batch_iter
            ),
            "n bigint",
        )
        max_bytes, total_bytes = batch_sizes.selectExpr("max(n)", "sum(n)").first()
    assert max_bytes < 2 * batches.ARROW_BATCH_BYTES < total_bytes


def test_histogram_pass_uses_binary_columns_and_evaluates_only_ancestor_splits(
    training, monkeypatch
):
    assert {dtype for _, dtype in passes.pack(training, 1).blocks.dtypes} == {"binary"}
    original_histograms = passes.BlockTable.histograms
    recorded_requests = []
    monkeypatch.setattr(
        passes.BlockTable,
        "histograms",
        lambda table, requests: recorded_requests.extend(requests)
        or original_histograms(table, requests),
    )
    boost(
        training,
        [FitRequest(params=TreeParams(num_leaves=20))],
        TrainingBudget(rounds=1),
    )

    def get_subtree_leaves(tree, node_no):
        return (
            get_subtree_leaves(tree, tree[node_no].left)
            | get_subtree_leaves(tree, tree[node_no].right)
            if tree[node_no].split
            else {node_no}
        )

    assert len(recorded_requests) > 3
    for request in recorded_requests:
        (tree,) = request.ensemble.trees
        assert all(
            get_subtree_leaves(tree, node_no) & set(request.leaves)
            for node_no, node in enumerate(tree)
            if node.split
        )


def test_fit_recovers_from_cache_eviction(spark, training, monkeypatch):
    hyperparams = Hyperparameters(trees=SAMPLING_PARAMS)
    budget = TrainingBudget(rounds=3)
    baseline_fit = fit_model(training, hyperparams, budget).fit
    original_histograms = passes.BlockTable.histograms

    def clear_cache_and_compute_histograms(table, requests):
        spark.catalog.clearCache()
        return original_histograms(table, requests)

    monkeypatch.setattr(
        passes.BlockTable, "histograms", clear_cache_and_compute_histograms
    )
    monkeypatch.setattr(passes.BlockTable, "should_catch_up", True)
    assert fit_model(training, hyperparams, budget).fit.trees == baseline_fit.trees


def test_early_stopping_triggers_after_exactly_patience_rounds(spark, training):
    validation_runs = generate_races(100, seed=1)
    overfitting_params = Hyperparameters(
        trees=TreeParams(
            learning_rate=0.9, num_leaves=8, max_depth=3, min_data_in_leaf=2
        )
    )
    fitted = fit_model(
        training,
        overfitting_params,
        TrainingBudget(rounds=50, patience=3),
        validation=to_spark_df(spark, validation_runs),
    )
    fit = fitted.fit
    eval_rows = validation_runs[validation_runs.finish_pos > 1]
    staged_scores = plain.staged_scores(
        node_table(spark, Ensemble(tuple(fit.trees))).toPandas(), eval_rows
    )
    assert fit.watch_auc == pytest.approx(
        [plain.auc(eval_rows.next_top3, scores) for scores in staged_scores], abs=1e-12
    )
    assert len(fit.trees) == fit.best_round + 3 < 50
    assert (
        len(fitted.model.ensemble.trees)
        == fit.best_round
        == np.argmax(fit.watch_auc) + 1
    )
    assert fit.fit_rows == len(plain.assign_soft_labels(generate_races()))
    assert (
        fitted.unlabelled_rows
        == generate_races().query("finish_pos > 1").margin.isna().sum()
    )


def test_early_stopping_supports_custom_metric(spark, training):
    def compute_brier_score(scored, group_cols):
        return scored.groupBy(group_cols).agg(
            F.expr("avg(pow(pred_prob - true_label, 2)) AS brier")
        )

    validation_runs = generate_races(100, seed=1)
    hyperparams = Hyperparameters(trees=TreeParams(learning_rate=1.9, max_depth=2))
    options = {
        "validation": to_spark_df(spark, validation_runs),
        "metric": Metric("brier", compute_brier_score, higher_is_better=False),
    }
    fit = fit_model(
        training, hyperparams, TrainingBudget(rounds=50, patience=1), **options
    ).fit
    eval_rows = validation_runs[validation_runs.finish_pos > 1]
    staged_scores = plain.staged_scores(
        node_table(spark, Ensemble(tuple(fit.trees))).toPandas(), eval_rows
    )
    assert fit.watch_metric == pytest.approx(
        [
            ((plain.sigmoid(scores) - eval_rows.next_top3) ** 2).mean()
            for scores in staged_scores
        ]
    )
    assert len(fit.trees) - 1 == fit.best_round == np.argmin(fit.watch_metric) + 1


def test_constant_features_produce_single_leaf_trees(spark):
    runs = to_spark_df(
        spark,
        generate_races(20).assign(
            speed=np.nan, age=3.0, noise=np.nan, stable="a", next_top3=0
        ),
    )
    fit = fit_model(
        prepare_training(runs, SPEC), budget=TrainingBudget(rounds=3, patience=1)
    ).fit
    assert [len(tree) for tree in fit.ensemble.trees] == [
        1,
        1,
        1,
    ] and fit.best_auc is None
    assert fit.ensemble.bias == pytest.approx(
        plain.assign_soft_labels(generate_races(20)).y_soft.mean()
    )


def test_invalid_inputs_and_params_fail_fast(spark, training):
    with pytest.raises(ValueError, match="No training row"):
        prepare_training(
            to_spark_df(spark, generate_races(5).assign(margin=np.nan)), SPEC
        )
    with pytest.raises(ValueError, match="at most 255 bins"):
        fit_model(training, Hyperparameters(trees=TreeParams(max_bin=300)))
    with pytest.raises(ValueError, match="categories of 100 rows"):
        fit_model(training, Hyperparameters(trees=TreeParams(min_category_rows=5)))
    with pytest.raises(ValueError, match="num_leaves=1, bagging_fraction=0"):
        TreeParams(num_leaves=1, bagging_fraction=0)
    with pytest.raises(TypeError, match="leaves"):
        Hyperparameters.from_values({"leaves": 3})


@pytest.mark.parametrize("fetched_values", [100, 100_000])
def test_features_are_binned_independently(spark, monkeypatch, fetched_values):
    monkeypatch.setattr(binning, "FETCHED_VALUES", fetched_values)
    numeric_exprs = {
        "smooth": "exp(id / 100)",
        "flag": "int(id > 5)",
        "tied": "least(id, 2500)",
        "eight": "least(id, 7)",
    }
    df = spark.range(8000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in numeric_exprs.items()),
        "IF(id % 2 = 0, id % 6, id) AS kind",
    )
    smooth_bins, flag_bins, tied_bins, eight_value_bins, category_bins = (
        binning.fit_bins(df, Features.of(tuple(numeric_exprs), ("kind",)), 8, 2)
    )
    np.testing.assert_allclose(
        100 * np.log(smooth_bins.edges), np.arange(1, 8) * 1000 - 1
    )
    assert [
        bins.edges.tolist() for bins in (flag_bins, tied_bins, eight_value_bins)
    ] == [[0, 1], [999, 1999, 2499, 2500], [6, 7]]
    assert flag_bins.has_every_value and not smooth_bins.has_every_value
    assert category_bins.codes == {"0": 1, "2": 2, "4": 3}


@pytest.mark.parametrize("limit", ["MAX_BINS", "MAX_BIN_BYTES"])
def test_exceeding_bin_limit_raises_instead_of_dropping_categories(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(binning, "FETCHED_VALUES", 10)
    monkeypatch.setattr(binning, limit, 50)
    with pytest.raises(ValueError, match="raise min_category_rows"):
        binning.fit_bins(
            spark.range(60).selectExpr("string(id) AS kind"),
            Features.of((), ("kind",)),
            8,
            1,
        )


@pytest.mark.parametrize(
    "signal",
    ["id % 1500 >= 1200", "id % 397 = 0"],
    ids=["rarer categories", "rare flag"],
)
def test_finds_signal_among_high_cardinality_and_continuous_features(spark, signal):
    runs = (
        spark.range(90_000)
        .where("id < 60000 OR id % 1500 < 1100")
        .selectExpr(
            "id AS row_id",
            "1 AS race_id",
            "2 AS finish_pos",
            f"IF({signal}, 0D, 1D) AS margin",
            f"int({signal}) AS next_top3",
            "double(hash(id)) AS smooth",
            "double(id % 397 > 0) AS flag",
            "string(id % 1500) AS trainer",
        )
    )
    spec = ColumnSpec(features=Features.of(("smooth", "flag"), ("trainer",)))
    params = TreeParams(max_depth=1, min_category_rows=30)
    fitted = fit_model(
        prepare_training(runs, spec, params),
        Hyperparameters(trees=params),
        TrainingBudget(rounds=1),
    )
    assert roc_auc(score_labelled(runs, fitted.model, spec)).first().auc == 1


def test_rank_based_stumps_match_histogram_stumps(spark, monkeypatch):
    runs = to_spark_df(spark, generate_races())
    hyperparams = Hyperparameters(
        trees=TreeParams(learning_rate=0.9, lambda_l1=0.1, lambda_l2=1.0)
    )
    histogram_stumps = collect_records(
        stump_table(spark, fit_stumps(runs, hyperparams, 3, SPEC))
    )
    monkeypatch.setattr(stumps, "HISTOGRAM_VALUES", 10)
    assert len(histogram_stumps) == 3
    assert_same_rows(
        collect_records(stump_table(spark, fit_stumps(runs, hyperparams, 3, SPEC))),
        histogram_stumps,
    )


def test_stump_fitting_stops_when_no_split_has_positive_gain(spark):
    assert (
        fit_stumps(
            to_spark_df(spark, generate_races(4)), Hyperparameters(), 3, SPEC
        ).trees
        == []
    )


def test_training_mse_is_comparable_to_spark_gbt_regressor(spark):
    feature_names = SPEC.features.numeric
    training = prepare_training(
        to_spark_df(spark, generate_races().fillna({"speed": 0})),
        ColumnSpec(features=Features(feature_names)),
    )
    params = TreeParams(learning_rate=0.5, max_depth=3)
    train_mse = fit_model(
        training,
        Hyperparameters(trees=params),
        TrainingBudget(rounds=6),
        stop_early=False,
    ).fit.train_mse[-1]
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(training.rows)
    train_df = assembled_df.withColumn("label", soft_target())
    gbt_model = GBTRegressor(
        maxIter=6, maxDepth=3, stepSize=0.25, minInstancesPerNode=20, seed=0
    ).fit(train_df)
    assert (
        train_mse
        <= 1.02
        * gbt_model.transform(train_df)
        .agg(F.expr("avg(pow(label - prediction, 2))"))
        .first()[0]
    )


def test_pipeline_stage_supports_param_maps_and_persistence(spark, tmp_path):
    runs = to_spark_df(
        spark, generate_races(100).rename(columns={"finish_pos": "rank"})
    )
    booster = SoftLabelBooster(
        replace(SPEC, position="rank"),
        TrainingBudget(rounds=2),
        alpha=1.0,
        num_leaves=4,
    )
    pipeline_model = Pipeline(stages=[booster]).fit(runs, {booster.num_leaves: 2})
    assert {len(tree) for tree in pipeline_model.stages[0].model.ensemble.trees} == {3}
    assert pipeline_model.stages[0].model.best_params["alpha"] == 1.0
    pipeline_model.save(str(tmp_path / "stages"))
    scored = collect_records(
        PipelineModel.load(str(tmp_path / "stages")).transform(runs)
    )
    assert len(scored) == 700
    assert_same_rows(scored, collect_records(pipeline_model.transform(runs)))
