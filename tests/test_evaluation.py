import numpy as np
import pandas as pd
import pytest

from rankcast.operators import calibration, confusion, distribution, roc, roc_sketch
from rankcast.plans import evaluation
from rankcast.sources.storage import reliable_checkpoint
from rankcast.sources.tables import create_small_dataframe
from tests import plain
from tests.compare import assert_same_table
from tests.made_up import to_spark_df

SCHEMA = "pred_prob double, true_label int"


@pytest.fixture(scope="module")
def eight(spark):
    """Return eight exactly representable scores on bin edges, plus three rows with a missing score or label."""
    scores = [
        0.5,
        0.5625,
        0.5625,
        0.625,
        0.625,
        0.6875,
        0.75,
        0.75,
        0.9,
        None,
        float("nan"),
    ]
    return create_small_dataframe(
        spark, zip(scores, [0, 0, 1, 0, 0, 1, 1, 1, None, 1, 0]), SCHEMA
    )


@pytest.fixture(scope="module")
def difficult():
    """Return edge-case model scores: tightly clustered, rounded, constant, nearly separable and with rare positives."""
    rng, size = np.random.default_rng(0), 20_000
    label = (rng.random(size) < 0.3).astype("int32")
    signal = label + rng.normal(size=size)
    models = {
        "bunched": (0.5 + signal * 1e-9, label),
        "coarse": (plain.sigmoid(signal).round(1), label),
        "constant": (np.full(size, 0.5), label),
        "sharp": (plain.sigmoid(5 * label + signal - 3), label),
        "rare": (plain.sigmoid(-signal), label * (np.arange(size) < 20)),
    }
    model_pdfs = [
        pd.DataFrame({"model": name, "pred_prob": p, "true_label": y})
        for name, (p, y) in models.items()
    ]
    return pd.concat(model_pdfs)


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_auc_gives_ties_half_credit(eight):
    assert values(roc.roc_auc(eight), "positives", "negatives", "auc") == [
        (4, 4, 0.84375)
    ]
    assert (
        roc.roc_auc(
            eight.selectExpr("exp(9 * pred_prob) - 300 AS pred_prob", "true_label")
        )
        .first()
        .auc
        == 0.84375
    )


def test_auc_is_null_without_both_classes(eight):
    assert roc.roc_auc(eight.where("true_label = 1")).first().auc is None
    assert values(
        roc.roc_auc(eight.where("pred_prob < 0")), "positives", "negatives", "auc"
    ) == [(0, 0, None)]


def test_roc_curve_drops_only_points_between_equal_steps(spark, eight):
    assert values(roc.roc_curve(eight), "fpr", "tpr") == [
        (0, 0),
        (0, 0.5),
        (0, 0.75),
        (0.5, 0.75),
        (0.75, 1),
        (1, 1),
    ]
    separable_df = spark.range(1000).selectExpr(
        "id / 1000 AS pred_prob", "int(id >= 600) AS true_label"
    )
    expected_points = [(0, 0, 0), (1, 0, 1), (2, 0, 400), (3, 600, 400)]
    assert (
        values(roc.roc_curve(separable_df), "point_no", "fp", "tp") == expected_points
    )
    assert roc.roc_curve(separable_df, drop_intermediate=False).count() == 1001


def test_score_at_threshold_is_positive(eight):
    sweep_df = confusion.threshold_sweep(eight, thresholds=[0.5, 0.6, 0.75])
    expected = [(0.5, 0, 4, 0, 4), (0.6, 2, 2, 1, 3), (0.75, 4, 0, 2, 2)]
    assert values(sweep_df, "threshold", "tn", "fp", "fn", "tp") == expected


def test_calibration_bins_are_right_closed_like_pandas(spark, eight):
    bins_df = calibration.calibration_bins(eight, bins=4)
    assert values(bins_df, "bin_no", "row_count", "positive_count") == [
        (0, 3, 1),
        (1, 2, 0),
        (2, 1, 1),
        (3, 2, 2),
    ]
    for scores in ([0.5] * 3, np.arange(31) / 100 + 0.4):
        counts_df = calibration.calibration_bins(
            create_small_dataframe(spark, [(score, 1) for score in scores], SCHEMA)
        )
        expected = pd.Series(pd.cut(np.array(scores), 10, labels=False)).value_counts()
        assert dict(values(counts_df, "bin_no", "row_count")) == expected.to_dict()


def test_histogram_bins_are_left_closed(eight):
    histogram_df = distribution.score_histogram(eight, bins=2)
    expected = [(0, 0.5625, 1), (0, 0.625, 3), (1, 0.65625, 1), (1, 0.75, 3)]
    assert values(histogram_df, "true_label", "bin_right", "row_count") == expected


def test_box_statistics(spark, eight):
    expected = [(0, 0.546875, 0.59375, 0.625), (1, 0.65625, 0.71875, 0.75)]
    assert (
        values(distribution.box_statistics(eight), "true_label", "q1", "q2", "q3")
        == expected
    )
    skewed_stats_df = distribution.box_statistics(
        create_small_dataframe(spark, [(0.0, 1), (0.0, 1), (0.0, 1), (1.0, 1)], SCHEMA)
    )
    assert values(skewed_stats_df, "q3", "whisker_high", "outliers_high") == [
        (0.25, 0.25, 1)
    ]


@pytest.mark.parametrize(
    "operator",
    [
        roc.roc_curve,
        roc.best_thresholds,
        roc_sketch.coarse_roc_curve,
        calibration.calibration_bins,
        distribution.score_histogram,
        distribution.box_statistics,
    ],
)
def test_unlabelled_input_returns_no_rows(eight, operator):
    assert operator(eight.where("true_label IS NULL")).collect() == []


@pytest.mark.parametrize(
    ("groups", "kept"), [(["model"], "true"), ([], "true"), ([], "true_label IS NULL")]
)
def test_precomputed_cumulative_counts_give_same_results(
    spark, eight, difficult, groups, kept
):
    scored_df = (
        to_spark_df(spark, difficult[::10])
        .unionByName(eight.union(eight).selectExpr("string(NULL) AS model", "*"))
        .unionByName(
            eight.where("true_label = 1").selectExpr("'one class' AS model", "*")
        )
        .where(kept)
    )
    totals_df = reliable_checkpoint(roc.cumulative_score_counts(scored_df, groups))
    for operator in (roc.roc_auc, roc.roc_curve, distribution.box_statistics):
        assert_same_table(
            operator(scored_df, groups, totals=totals_df).toArrow(),
            operator(scored_df, groups).toArrow(),
            1e-12,
        )


def test_auc_bounds_contain_exact_auc(spark, difficult):
    bounds = roc_sketch.bounded_auc(to_spark_df(spark, difficult), ["model"]).collect()
    assert len(bounds) == 5
    for row in bounds:
        model_pdf = difficult[difficult.model == row.model]
        assert (
            row.auc_low - 1e-12
            <= plain.auc(model_pdf.true_label, model_pdf.pred_prob)
            <= row.auc_high + 1e-12
        )
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.00175
        assert (row.positives, row.negatives) == (
            model_pdf.true_label.sum(),
            (1 - model_pdf.true_label).sum(),
        )


def test_coarse_roc_curve_approximates_exact_curve(spark, difficult):
    curves_pdf = roc_sketch.coarse_roc_curve(
        to_spark_df(spark, difficult), ["model"]
    ).toPandas()
    for name, model_pdf in difficult.groupby("model"):
        curve_pdf = curves_pdf[curves_pdf.model == name].sort_values("fpr_pct")
        cumulative_counts = pd.crosstab(
            -model_pdf.pred_prob.to_numpy(), model_pdf.true_label.to_numpy()
        ).cumsum()
        fpr, tpr = (
            np.r_[0, cumulative_counts[label] / cumulative_counts[label].max()]
            for label in (0, 1)
        )
        assert curve_pdf.fpr_pct.tolist() == list(range(101))
        assert curve_pdf.tpr.is_monotonic_increasing and curve_pdf.tpr.iloc[-1] == 1
        assert (
            curve_pdf.tpr >= np.interp(curve_pdf.fpr_pct / 100 - 1e-9, fpr, tpr) - 0.002
        ).all()
        assert (
            curve_pdf.tpr <= np.interp(curve_pdf.fpr_pct / 100 + 1e-9, fpr, tpr) + 0.002
        ).all()


def test_approximate_quartiles_have_bounded_rank_error(spark, data_dir):
    log_pdf = pd.read_parquet(f"{data_dir}/score_log.parquet")
    grouped_scores = log_pdf.groupby(
        ["model_tag", log_pdf.scored_at.dt.year, "true_label"]
    ).pred_prob
    rows = evaluation.approx_score_quartiles(spark, data_dir).collect()
    assert len(rows) == grouped_scores.ngroups
    for row in rows:
        scores = grouped_scores.get_group(
            (row.model_tag, row.score_year, row.true_label)
        )
        assert (row.row_count, row.min_prob, row.max_prob) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (scores < estimate).sum() <= (quantile + 0.002) * len(scores) + 1
            assert (scores <= estimate).sum() >= (quantile - 0.002) * len(scores) - 1


def test_calibration_curve_maximises_likelihood(spark, difficult):
    curves_df = calibration.fit_calibration(to_spark_df(spark, difficult), ["model"])
    calibrated_pdf = calibration.with_calibrated_prob(
        to_spark_df(spark, difficult), curves_df, ["model"]
    ).toPandas()
    assert {row.model for row in curves_df.collect() if row.slope is None} == {
        "constant"
    }
    for row in curves_df.where("slope IS NOT NULL").collect():
        model_pdf = calibrated_pdf[calibrated_pdf.model == row.model]
        y = model_pdf.true_label
        p = model_pdf.pred_prob.clip(1e-6, 1 - 1e-6)
        q = model_pdf.calibrated_prob
        logits = np.log(p / (1 - p))
        assert (
            abs((y - q).mean()) < 1e-7
            and abs(((y - q) * (logits - logits.mean()) / logits.std()).mean()) < 1e-7
        )
        assert row.log_loss_before == pytest.approx(
            -np.log(np.where(y, p, 1 - p)).mean()
        )
        assert row.log_loss_after == pytest.approx(
            -np.log(np.where(y, q, 1 - q)).mean()
        )
        assert row.log_loss_after <= row.log_loss_before


def test_calibration_curve_is_null_under_quasi_complete_separation(spark):
    quasi_separated_df = create_small_dataframe(
        spark, [(0.0, 0), (0.5, 0), (0.5, 1), (1.0, 1)], SCHEMA
    )
    (curve,) = calibration.fit_calibration(quasi_separated_df).collect()
    assert (curve.row_count, curve.intercept, curve.slope, curve.log_loss_after) == (
        4,
        None,
        None,
        None,
    )
    assert curve.log_loss_before == pytest.approx(np.log(2) / 2, abs=1e-6)


def test_logged_models_are_recalibrated_where_possible(spark, data_dir):
    curves_pdf = evaluation.probability_recalibration(spark, data_dir).toPandas()
    assert len(curves_pdf) == 6 and curves_pdf.slope.count() == 4
    assert (curves_pdf.log_loss_after < curves_pdf.log_loss_before).sum() == 4


def test_mean_calibrated_score_matches_positive_rate_per_model(spark, tiny_dir):
    scores_pdf = evaluation.calibrated_scores(spark, tiny_dir).toPandas()
    assert len(scores_pdf) == len(pd.read_parquet(f"{tiny_dir}/score_log.parquet"))
    means_pdf = scores_pdf.dropna().groupby("model_tag").mean()
    assert len(means_pdf) == 4
    np.testing.assert_allclose(means_pdf.calibrated_prob, means_pdf.true_label)
