import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rankcast.learning import search, validation
from rankcast.learning.params import (
    SEARCH_SPACE,
    TrainingBudget,
    Hyperparameters,
    ParamRange,
    TreeParams,
)
from rankcast.learning.training import prepare_training
from rankcast.learning.validation import CrossValidator
from rankcast.operators import pruning, trials
from rankcast.plans import previews, tuning, tuning_sql
from rankcast.sources.tables import create_small_dataframe
from tests import plain
from tests.compare import assert_same_rows, assert_same_table, connect, collect_records
from tests.made_up import SPEC, to_spark_df, generate_races

STUMP_SPACE = SEARCH_SPACE | {
    "max_depth": ParamRange(1, 1),
    "feature_fraction": ParamRange(0.25, 1.0),
}
BUDGET = TrainingBudget(rounds=2, folds=2, trials=9)


@pytest.fixture(scope="module")
def training(spark):
    return prepare_training(to_spark_df(spark, generate_races()), SPEC)


@pytest.fixture(scope="module")
def finished(training, tmp_path_factory):
    folder = tmp_path_factory.mktemp("search")
    return folder, search.search_parameters(training, str(folder), BUDGET, STUMP_SPACE)


@pytest.fixture
def fitted(monkeypatch):
    """Record the requests and resulting fits of each boost_packed call made during cross-validation."""
    boost_packed, calls = validation.boost_packed, []

    def spy_boost_packed(packed, requests, *args, **kwargs):
        calls.append((requests, boost_packed(packed, requests, *args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(validation, "boost_packed", spy_boost_packed)
    return calls


def test_cross_validation_excludes_held_out_fold_from_training(training):
    validator = CrossValidator(training, TrainingBudget(rounds=3, folds=3))
    (result,) = validator.validate([Hyperparameters(trees=TreeParams(max_depth=2))])
    scores = (
        validator.held_out_scores(result)
        .toPandas()
        .merge(plain.assign_soft_labels(generate_races())[["row_id", "y_soft"]])
    )
    assert (
        len(scores) == training.row_count
        and (scores.groupby("race_id").fold.nunique() == 1).all()
    )
    for fold, fit in enumerate(result.fits):
        held_out = scores[scores.fold == fold]
        train = scores[scores.fold != fold]
        assert (fit.trees[0][0].cover, fit.target_mean) == (
            len(train),
            pytest.approx(train.y_soft.mean()),
        )
        assert held_out.fold_auc.unique() == pytest.approx(
            [plain.auc(held_out.true_label, held_out.pred_prob)]
        )
    assert scores.cv_auc.unique() == pytest.approx([scores.fold_auc.unique().mean()])


def test_sampled_hyperparameters_are_distinct_and_cover_search_space():
    samples = pd.DataFrame(
        [
            search.sample_hyperparameters(trial_no, seed=3).values()
            for trial_no in range(3000)
        ]
    )
    assert not samples.duplicated().any()
    for name, bounds in SEARCH_SPACE.items():
        midpoint = (
            np.sqrt(bounds.low * bounds.high)
            if bounds.log
            else (bounds.low + bounds.high) / 2
        )
        assert samples[name].between(bounds.low, bounds.high).all()
        assert (samples[name] < midpoint).mean() == pytest.approx(0.5, abs=0.04)
    assert set(samples.max_depth) == set(range(-1, 17))


def test_search_prunes_by_median_rule_and_saves_best_parameters(spark, finished):
    folder, result = finished
    history = result.history.toPandas().sort_values("trial_no")
    assert history.trial_no.tolist() == list(range(9))
    assert (history.cv_auc.isna() == (history.trial_state == "pruned")).all()
    best_trial = history.loc[history.cv_auc.idxmax()]
    assert history.trial_no[history.is_best].tolist() == [best_trial.trial_no]
    assert (
        json.loads((folder / search.BEST_PARAMETERS_FILE).read_text())
        == best_trial[list(SEARCH_SPACE)].to_dict()
    )

    trial_log_df = result.history.selectExpr(
        "trial_no AS trial_id", "*", "0 AS fold", "first_fold_aucs AS aucs"
    )
    replay_df = pruning.replay_median_rule(
        trial_log_df.drop("fold", "aucs"),
        trial_log_df.select("trial_id", "fold", "aucs"),
    )
    pruned_ids = {
        row.trial_id for row in replay_df.where("prune_round IS NOT NULL").collect()
    }
    assert pruned_ids == set(history.trial_no[history.trial_state == "pruned"]) != set()


def test_search_packs_data_once_and_pruned_trials_fit_one_fold(
    training, tmp_path, monkeypatch, fitted
):
    pack, pack_calls = validation.pack, []
    monkeypatch.setattr(
        validation, "pack", lambda *args: pack_calls.append(args) or pack(*args)
    )
    history = search.search_parameters(
        training, str(tmp_path), BUDGET, STUMP_SPACE
    ).history.collect()
    fold_counts = Counter(
        request.shape.alpha for requests, _ in fitted for request in requests
    )
    assert len(pack_calls) == 1 and len(fitted) <= 3
    assert fold_counts == {
        trial.alpha: 1 if trial.trial_state == "pruned" else 2 for trial in history
    }


def test_interrupted_search_resumes_without_repeating_trials(
    training, finished, tmp_path, monkeypatch
):
    next_trials = search._next_trials
    start_indices = []

    def fail_on_third_call(validator, finished_trials, space):
        start_indices.append(len(finished_trials))
        if len(start_indices) == 3:
            raise ConnectionError("the application was stopped")
        return next_trials(validator, finished_trials, space)

    monkeypatch.setattr(search, "TRIALS_PER_WAVE", 1)
    monkeypatch.setattr(search, "_next_trials", fail_on_third_call)
    with pytest.raises(ConnectionError):
        search.search_parameters(training, str(tmp_path), BUDGET, STUMP_SPACE)
    for _ in range(2):
        resumed = search.search_parameters(training, str(tmp_path), BUDGET, STUMP_SPACE)
    assert start_indices == [0, 5, 6, 6, 7, 8]
    assert_same_rows(
        collect_records(resumed.history),
        collect_records(finished[1].history),
        tolerance=0,
    )


def test_preview_search_applies_sampled_parameters_and_exceeds_minimum_auc(
    spark, data_dir, fitted
):
    history = (
        previews.parameter_search(spark, data_dir).toPandas().sort_values("trial_no")
    )
    assert history.max_depth.tolist() == [13, 15]
    assert (
        history.cv_auc[history.is_best].tolist() == [history.cv_auc.max()]
        and history.cv_auc.max() > 0.65
    )
    ((_, fits),) = fitted
    assert (
        max(len(tree) for tree in fits[0].trees) == 2 * history.num_leaves.iloc[0] - 1
    )


def test_search_does_not_resume_when_training_data_changes(spark, finished):
    folder, previous_result = finished
    new_training = prepare_training(to_spark_df(spark, generate_races(seed=5)), SPEC)
    (trial,) = search.search_parameters(
        new_training, str(folder), TrainingBudget(2, folds=2, trials=1), STUMP_SPACE
    ).history.collect()
    assert trial.cv_auc != previous_result.history.where("trial_no = 0").first().cv_auc


def test_pruning_callback_stops_selected_fits_early(training):
    stump_params = Hyperparameters(trees=TreeParams(max_depth=1))
    validator = CrossValidator(training, TrainingBudget(rounds=13, folds=2))
    fits_by_trial = validator.fit_folds(
        [stump_params, stump_params], [0, 1], lambda fits: [0, 1]
    )
    assert [[len(fit.trees) for fit in trial_fits] for trial_fits in fits_by_trial] == [
        [10, 10],
        [13, 13],
    ]


def test_trial_is_not_pruned_while_pending_trials_could_lower_median():
    peer_curves = [[0.60], [0.62], [0.70], [0.71], [0.72]]
    assert search.should_prune([0.67], peer_curves) and not search.should_prune(
        [0.67], peer_curves, undecided=[[0.9], [0.5]]
    )
    assert search.should_prune([0.65], peer_curves, undecided=[[0.9], [0.5]])


def test_early_stopping_replay_ignores_rounds_after_stop(spark):
    curves = [(1, 0, [0.5, 0.6, 0.6, 0.6, 0.9]), (2, 0, [0.0, 0.0, 0.1]), (3, 0, [])]
    curves_df = create_small_dataframe(
        spark, curves * 2, "trial_id bigint, fold bigint, aucs array<double>"
    )
    replayed = (
        trials.replay_early_stopping(curves_df, patience=2)
        .orderBy("trial_id")
        .drop("fold")
        .collect()
    )
    assert list(map(tuple, replayed)) == [(1, 5, 4, 2, 0.6, 1), (2, 3, 3, 3, 0.1, 0)]


@pytest.mark.parametrize("trials_per_tile", [3, 1000])
def test_median_rule_is_exact_for_any_tile_size(
    spark, data_dir, monkeypatch, trials_per_tile
):
    monkeypatch.setattr(pruning, "TRIALS_PER_TILE", trials_per_tile)
    expected = connect(data_dir).sql(tuning_sql.MEDIAN_STOPPING).to_arrow_table()
    assert_same_table(
        tuning.median_stopping(spark, data_dir).toArrow(), expected, tolerance=0
    )


def test_parameter_importance_recovers_synthetic_effects(spark):
    samples = pd.DataFrame(
        [
            search.sample_hyperparameters(trial_no, seed=1).values()
            for trial_no in range(300)
        ]
    )
    # AUC peaks mid-range in alpha, which correlation would miss, and has a weaker linear dependence on gamma.
    samples["cv_auc"] = (
        0.7 - 0.02 * np.log(samples.alpha / np.sqrt(10)) ** 2 + 0.02 * samples.gamma
    )
    samples.loc[::10, "lambda_l1"] = np.nan
    studies = pd.concat(
        [
            samples.assign(study_id=1),
            samples[:1].assign(study_id=2),
            samples.assign(study_id=3, cv_auc=0.6),
        ]
    )
    effects = (
        trials.parameter_importance(to_spark_df(spark, studies))
        .toPandas()
        .sort_values("place")
    )
    synthetic_effects = effects[effects.study_id == 1]
    assert (
        synthetic_effects.parameter[:2].tolist() == ["alpha", "gamma"]
        and synthetic_effects.importance[:2].sum() > 0.9
    )
    assert synthetic_effects.importance.sum() == pytest.approx(1) and len(effects) == 36
    assert effects[effects.study_id > 1].importance.isna().all()
