import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rankcast.jobs import promotion
from rankcast.learning.params import TrainingBudget
from rankcast.plans import previews
from rankcast.plans.inputs import load_saved_model
from rankcast.sources.packages import load_package, save_package
from rankcast.trees.ensemble import Ensemble, Node
from rankcast.trees.model import RankModel
from tests import plain
from tests.made_up import SPEC, to_spark_df, generate_races

CONSTANT_MODEL = RankModel(
    Ensemble(((Node(10, 0.5),),)),
    SPEC.features,
    0.6,
    best_params={"alpha": 1.0, "max_depth": 2},
)


def test_promotion_is_atomic_and_requires_strictly_higher_auc(
    spark, tmp_path, monkeypatch
):
    runs_df = to_spark_df(spark, generate_races().assign(race_date=1))
    source_dir = str(tmp_path / "source")
    output_dir = str(tmp_path / "out")
    save_package(spark, CONSTANT_MODEL, source_dir)
    first_result = promotion.refit_and_promote(
        runs_df, source_dir, output_dir, TrainingBudget(rounds=2)
    )
    serving_dir = promotion.get_serving_package(spark, output_dir)
    assert (
        first_result.promoted
        and first_result.saved_auc == 0.5
        and load_package(spark, source_dir) == CONSTANT_MODEL
    )
    assert load_package(spark, serving_dir) == replace(
        CONSTANT_MODEL, ensemble=first_result.refit.ensemble
    )

    def fail_write(session, path, content):
        raise ConnectionError("the application was stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(promotion, "write_text", fail_write)
        promotion.refit_and_promote(
            runs_df, serving_dir, output_dir, TrainingBudget(rounds=4)
        )
    assert promotion.get_serving_package(spark, output_dir) == serving_dir

    promotion.refit_and_promote(
        runs_df, serving_dir, output_dir, TrainingBudget(rounds=2)
    )
    decision = json.loads(
        Path(
            promotion.get_serving_package(spark, output_dir), promotion.DECISION
        ).read_text()
    )
    assert decision == {
        "saved_auc": first_result.refit_auc,
        "refit_auc": first_result.refit_auc,
        "promoted": False,
    }
    with pytest.raises(ValueError, match="its own source"):
        promotion.refit_and_promote(runs_df, f"{output_dir}/refit/", output_dir)


def test_saved_and_refit_models_are_evaluated_on_returned_holdout(
    spark, data_dir, tmp_path
):
    result_pdf = (
        previews.refit_and_promote(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    holdout_pdf = plain.split_non_winners(
        pd.read_parquet(f"{data_dir}/race_runs.parquet")
    )[1].sort_values("row_id")
    saved_nodes_pdf = pd.read_parquet(f"{data_dir}/tree_nodes.parquet").query(
        "package_name == 'current'"
    )
    for name, nodes_pdf in (
        ("saved", saved_nodes_pdf),
        ("refit", pd.read_parquet(tmp_path / "refit" / "trees")),
    ):
        np.testing.assert_allclose(
            result_pdf[f"{name}_prob"],
            plain.sigmoid(plain.staged_scores(nodes_pdf, holdout_pdf)[-1]),
        )
        (auc,) = result_pdf[f"{name}_auc"].unique()
        assert (
            0.65
            < auc
            == pytest.approx(
                plain.auc(holdout_pdf.next_top3, result_pdf[f"{name}_prob"])
            )
        )
    assert (result_pdf.promoted == (result_pdf.refit_auc > result_pdf.saved_auc)).all()
    assert (
        result_pdf.served_prob
        == result_pdf.refit_prob.where(result_pdf.promoted, result_pdf.saved_prob)
    ).all()
    refit_model = load_package(spark, str(tmp_path / "refit"))
    assert refit_model == replace(
        load_saved_model(spark, data_dir, "current"), ensemble=refit_model.ensemble
    )
