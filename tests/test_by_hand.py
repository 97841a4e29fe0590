"""Check queries against hand-computed results on synthetic rows with ties, nulls and missing classes."""

import json
from datetime import date
from math import exp, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.plans import (
    evaluation,
    explanation,
    models,
    prediction,
    preparation,
    tuning,
)
from rankcast.sources.tables import SCHEMAS
from rankcast.spec import CORE_FEATURES
from rankcast.trees import ensemble as ensembles
from rankcast.trees.ensemble import Ensemble, Node, Split, node_table
from tests.compare import assert_same_rows, collect_records

JANUARY = date(2020, 1, 5)
FEBRUARY = date(2020, 2, 5)
# SHAP values: body_weight contributes +1.5 for light horses, else -0.5; sex contributes +0.5 for colts, else -0.5.
STUMPS = Ensemble(
    (
        (
            Node(100, 0.0, Split("body_weight", 450.0), 1, 2, 2.0),
            Node(25, 1.0),
            Node(75, -1.0),
        ),
        (
            Node(100, 0.0, Split("sex", 0.0, ("牡",)), 1, 2, 1.0),
            Node(50, 0.5),
            Node(50, -0.5),
        ),
    )
)
UNUSED_FEATURES = CORE_FEATURES.numeric[1:]
MANIFEST = {"feature_names": CORE_FEATURES.names, "cat_cols": ["sex"]}
TABLES = {
    "score_log": (
        "score_id model_tag pred_prob true_label fold race_date",
        *[
            (1, "a", 0.9, 1, 0, JANUARY),
            (2, "a", 0.5, 0, 0, JANUARY),
            (3, "a", 0.5, 1, 0, JANUARY),
        ],
        *[
            (4, "a", 0.2, 0, 1, FEBRUARY),
            (5, "a", 0.1, 1, 1, FEBRUARY),
            (6, "a", 0.9, None, 0, JANUARY),
        ],
        *[
            (7, "a", 0.7, 1, 2, None),
            (8, "b", 0.6, 0, None, JANUARY),
            (9, "b", 0.3, 0, None, JANUARY),
        ],
        *[(score_id, "c", 0.4, None, 0, JANUARY) for score_id in range(21, 9, -1)],
    ),
    # The nine January rows form the training set.
    "race_runs": (
        "row_id race_date race_id finish_pos margin body_weight sex next_top3",
        (1, JANUARY, 1, 1, -0.1, 400.0, "セ", 1),
        (2, JANUARY, 1, 2, 0.1, 400.0, "牡", 1),
        (3, JANUARY, 1, 2, 0.1, 400.0, "牡", 0),
        (4, JANUARY, 1, 4, 0.6, 500.0, "牝", 0),
        (5, JANUARY, 2, 3, nan, nan, None, 1),
        (6, JANUARY, 2, 4, 0.2, None, "牝", 1),
        (7, JANUARY, None, 2, 0.3, 500.0, "牡", None),
        (8, JANUARY, 2, 0, 0.0, 500.0, "牡", 0),
        (9, JANUARY, 2, None, 0.0, 500.0, "牡", 0),
        (10, FEBRUARY, 1, 2, -5.0, 400.0, "牡", 1),
        (11, FEBRUARY, 3, 2, 0.1, 400.0, "牡", 0),
        (12, FEBRUARY, 3, 3, 0.1, 500.0, "", 0),
        (13, FEBRUARY, 3, 4, 0.1, 450.0, "牝", 1),
        (0, None, 3, 5, 0.1, 400.0, "牝", None),
    ),
    "race_cards": (
        "entry_id revision card_race_id card_date finish_pos body_weight sex",
        *[
            (1, 1, 7, JANUARY, 2, 500.0, "セ"),
            *[(1, 2, 7, FEBRUARY, 2, 400.0, "セ")] * 2,
        ],
        *[(2, 1, 7, FEBRUARY, 3, 400.0, "牡"), (2, 2, 7, FEBRUARY, 1, 400.0, "new")],
        *[
            (3, 1, 7, FEBRUARY, 2, None, ""),
            (4, 1, 7, FEBRUARY, 2, 400.0, "セ"),
            (5, 1, 7, FEBRUARY, 2, nan, None),
        ],
        (6, 1, 8, FEBRUARY, None, 400.0, "牡"),
    ),
    "model_packages": (
        "package_name manifest",
        ("current", json.dumps(MANIFEST | {"num_trees": 2, "prob_threshold": 0.6})),
        ("wide", json.dumps(MANIFEST)),
        ("stale", json.dumps(MANIFEST | {"num_trees": 9})),
        ("flat", json.dumps({"feature_names": ["Sex"]})),
        ("bare", json.dumps(MANIFEST)),
        ("nameless", "{}"),
        ("cut", '{"feature_names": ['),
    ),
    "search_trials": (
        "trial_id study_id trial_no trial_state alpha",
        *[
            (1, 1, 0, "stopped", 1.0),
            (2, 1, 1, "complete", 2.0),
            (3, 1, 2, "complete", None),
        ],
        *[(4, 1, 3, "complete", 4.0), (5, 2, 0, "complete", 5.0)],
    ),
    "trial_curves": (
        "trial_id fold aucs",
        *[(trial, fold, [0.9]) for trial in (1, 99) for fold in range(5)],
        *[(2, fold, [0.5] * 201 + [0.99]) for fold in range(5)],
        *[
            (trial, fold, [0.5, 0.5 + fold / 8])
            for trial in (3, 3, 4)
            for fold in range(5)
        ],
        *[(5, fold, [0.9] * fold) for fold in range(5)],
    ),
}


def sigmoid(raw_score):
    return 1 / (1 + exp(-raw_score))


def make_grid_row(grid_no, alpha, gamma):
    labels = [
        0.999999,
        0.999999,
        round(exp(-alpha / 2 - 2 * gamma), 9),
        min(round(exp(-2 * gamma), 9), 0.999999),
    ]
    return (
        grid_no,
        alpha,
        gamma,
        sum(labels) / 4,
        0.625 if gamma else 0.75,
        grid_no == 0,
    )


MEAN_PROB = (2 * sigmoid(1.5) + sigmoid(-1.5) + sigmoid(0.5)) / 4
EXPECTED = {
    evaluation.confusion_matrix: [
        *[("a", 0, 0, 1), ("a", 0, 1, 1), ("a", 1, 0, 1), ("a", 1, 1, 3)],
        *[("b", 0, 0, 1), ("b", 0, 1, 1), ("b", 1, 0, 0), ("b", 1, 1, 0)],
    ],
    evaluation.classification_report: [
        ("a", "class_0", 0.5, 0.5, 0.5, 2, 2 / 3),
        ("a", "class_1", 0.75, 0.75, 0.75, 4, 2 / 3),
        ("a", "macro_avg", 0.625, 0.625, 0.625, 6, 2 / 3),
        ("a", "weighted_avg", 2 / 3, 2 / 3, 2 / 3, 6, 2 / 3),
        ("b", "class_0", 1.0, 0.5, 2 / 3, 2, 0.5),
        ("b", "class_1", 0.0, 0.0, 0.0, 0, 0.5),
        ("b", "macro_avg", 0.5, 0.25, 1 / 3, 2, 0.5),
        ("b", "weighted_avg", 1.0, 0.5, 2 / 3, 2, 0.5),
    ],
    evaluation.misclassified: [
        (2, "a", "false_positive", None, None, 0.5, 1),
        (5, "a", "false_negative", None, None, 0.1, 1),
        (8, "b", "false_positive", None, None, 0.6, 1),
    ],
    evaluation.top_predictions: [
        *[
            ("a", 1, 1),
            ("a", 2, 6),
            ("a", 3, 7),
            ("a", 4, 2),
            ("a", 5, 3),
            ("a", 6, 4),
            ("a", 7, 5),
        ],
        *[("b", 1, 8), ("b", 2, 9), *(("c", rank, rank + 9) for rank in range(1, 11))],
    ],
    evaluation.best_threshold: [
        ("a", "accuracy", 0.7, 2 / 3, 2, 0, 2, 2),
        ("a", "f1", 0.1, 0.8, 0, 2, 0, 4),
        ("b", "accuracy", 0.6, 0.5, 1, 1, 0, 0),
        ("b", "f1", 0.6, 0.0, 1, 1, 0, 0),
    ],
    evaluation.fold_auc: [
        ("a", 0, 3, 0.75, 0.375),
        ("a", 1, 2, 0.0, 0.375),
        ("a", 2, 1, None, 0.375),
    ],
    evaluation.monthly_auc: [
        ("a", "2020-01", 3, 1.9 / 3, 2 / 3, 0.75),
        ("a", "2020-02", 2, 0.15, 0.5, 0.0),
        ("a", "unknown", 1, 0.7, 1.0, None),
        ("b", "2020-01", 2, 0.45, 0.0, None),
    ],
    preparation.soft_label_by_position: [
        (2, 3, 2, 0.999999, 0.5),
        (3, 1, 0, None, 1.0),
        (4, 2, 2, (exp(-2.1) + exp(-0.6)) / 2, 0.5),
    ],
    preparation.label_shape_grid: [
        make_grid_row(
            grid_no,
            (0.5, 1.0, 3.0, 8.0, 20.0)[grid_no // 4],
            (0.0, 0.3, 0.8, 1.5)[grid_no % 4],
        )
        for grid_no in range(20)
    ],
    prediction.race_picks: [
        (7, 1, 1, 2, sigmoid(0.5), 4),
        (7, 2, 4, 1, sigmoid(0.5), 4),
        (7, 3, 3, 1, sigmoid(-1.5), 4),
    ],
    prediction.unseen_categories: [("sex", "セ", 2, JANUARY), ("sex", "", 1, FEBRUARY)],
    prediction.package_comparison: [
        ("stale", 1, 4, (3 * sigmoid(1) + sigmoid(-1)) / 4, 0.75, 1),
        ("current", 2, 4, MEAN_PROB, 0.625, 2),
        ("wide", 2, 4, MEAN_PROB, 0.625, 3),
        ("flat", 1, 4, 0.5, 0.5, 4),
    ],
    models.package_load_check: [
        ("current", "ok", 2, 8, 1, 0.6),
        ("wide", "ok", 2, 8, 1, 0.5),
        ("stale", "tree_count_differs", 1, 8, 1, 0.5),
        ("flat", "unknown_feature", 1, 1, 0, 0.5),
        ("bare", "no_trees", 0, 8, 1, 0.5),
        ("nameless", "no_feature_names", 0, None, None, None),
        ("cut", "bad_json", 0, None, None, None),
    ],
    explanation.shap_by_value: [
        ("body_weight", 0, None, None, 2, -0.5, -0.5, -0.5),
        ("body_weight", 1, 400.0, None, 2, 1.5, 1.5, 1.5),
        ("body_weight", 2, 500.0, None, 2, -0.5, -0.5, -0.5),
        ("sex", 0, None, None, 1, -0.5, -0.5, -0.5),
        ("sex", 1, None, "牝", 2, -0.5, -0.5, -0.5),
        ("sex", 2, None, "牡", 3, 0.5, 0.5, 0.5),
        *[(name, 0, None, None, 6, 0.0, 0.0, 0.0) for name in UNUSED_FEATURES],
    ],
    explanation.prediction_reasons: [
        (entry_id, rank, feature, shap, sigmoid(weight_shap - 1))
        for entry_id, weight_shap in ((1, 1.5), (3, -0.5), (4, 1.5), (5, -0.5))
        for rank, feature, shap in (
            (1, "body_weight", weight_shap),
            (2, "sex", -0.5),
            (3, "career_starts", 0.0),
        )
    ],
    explanation.error_contributions: [
        *[
            ("tp", "body_weight", 2, 1.5, 1.5),
            ("fp", "body_weight", 1, 1.5, 1.5),
            ("tn", "body_weight", 1, -0.5, 0.5),
        ],
        *[
            ("tp", "sex", 2, 0.0, 0.5),
            ("fp", "sex", 1, 0.5, 0.5),
            ("tn", "sex", 1, -0.5, 0.5),
        ],
        *[
            (outcome, name, 1 + (outcome == "tp"), 0.0, 0.0)
            for outcome in ("tp", "fp", "tn")
            for name in UNUSED_FEATURES
        ],
    ],
    tuning.search_history: [
        (1, 1, 0, "stopped", None, None, False),
        (2, 1, 1, "complete", 0.5, 0.5, False),
        (3, 1, 2, "complete", 0.75, 0.75, True),
        (4, 1, 3, "complete", 0.75, 0.75, False),
        (5, 2, 0, "complete", None, None, False),
    ],
    tuning.best_parameters: [(1, 3, 2, 0.75, 3, None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("by-hand")
    tables = {
        name: [dict(zip(columns.split(), row)) for row in rows]
        for name, (columns, *rows) in TABLES.items()
    }
    packages = {
        "current": STUMPS,
        "wide": STUMPS,
        "stale": STUMPS.first(1),
        "flat": Ensemble(((Node(9),),)),
    }
    tables["tree_nodes"] = [
        node | {"package_name": name}
        for name, trees in packages.items()
        for node in collect_records(node_table(spark, trees))
    ]
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{name}.parquet"
        )
    return str(table_dir)


def assert_matches_expected(query, result_df):
    columns = result_df.columns[: len(EXPECTED[query][0])]
    assert_same_rows(
        collect_records(result_df.select(columns)),
        [dict(zip(columns, row, strict=True)) for row in EXPECTED[query]],
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, folder, query):
    assert_matches_expected(query, query(spark, folder))


def test_node_limit_applies_per_package_not_per_registry(spark, folder, monkeypatch):
    monkeypatch.setattr(ensembles, "MAX_NODES", 6)
    assert_matches_expected(
        prediction.package_comparison, prediction.package_comparison(spark, folder)
    )
    monkeypatch.setattr(ensembles, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="more than 5 nodes"):
        prediction.package_comparison(spark, folder)
