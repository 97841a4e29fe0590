import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankcast.functions.scores import SoftLabelParams
from rankcast.operators import features, folds, joins, labels
from rankcast.operators.sampling import sample_exactly
from rankcast.plans import preparation
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import ColumnSpec
from tests import plain
from tests.compare import collect_records


def test_soft_label_cases(spark):
    cases = [
        (1, 1, -0.2, "dropped"),
        (1, 2, 0.2, 0.999999),
        (1, 3, 0.5, 0.301194212),
        (1, 4, 1.2, 0.027323722),
        (2, 3, 0.4, 0.740818221),
        (2, 3, 0.4, 0.740818221),
        (2, 18, 9.9, 0.000001),
        (3, 1, 0.0, "dropped"),
        (4, 2, None, None),
        (4, 2, math.nan, None),
        (4, 3, 0.6, 0.740818221),
        (None, 2, 0.1, None),
        (5, None, 0.3, "dropped"),
        (5, math.nan, 0.3, "dropped"),
        (5, 0, 0.3, "dropped"),
    ]
    rows = [(row_id, *case[:3]) for row_id, case in enumerate(cases)]
    runs_df = create_small_dataframe(
        spark,
        rows,
        "row_id bigint, `レース(新/旧)` bigint, `着.順` double, `time behind` double",
    )
    spec = ColumnSpec(group="レース(新/旧)", position="着.順", margin="time behind")
    actual = {
        row["row_id"]: row["y_soft"]
        for row in collect_records(labels.with_soft_label(runs_df, spec))
    }
    assert actual == pytest.approx(
        {row_id: case[3] for row_id, case in enumerate(cases) if case[3] != "dropped"},
        abs=1e-9,
    )


def test_soft_label_uses_custom_params(spark):
    runs_df = create_small_dataframe(
        spark,
        [(1, 2, 0.5), (1, 5, 1.5)],
        "race_id bigint, finish_pos int, margin double",
    )
    labelled_df = labels.with_soft_label(
        runs_df, shape=SoftLabelParams(alpha=0.5, gamma=0.1, eps=0.01)
    )
    assert sorted(row.y_soft for row in labelled_df.collect()) == pytest.approx(
        [math.exp(-0.8), 0.99]
    )


@given(
    st.lists(st.integers(1, 12) | st.integers(1, 400), max_size=120), st.integers(2, 7)
)
def test_fold_assignments_match_greedy_load_balancing(sizes, fold_count):
    loads, expected = [0] * fold_count, []
    for size in sorted(sizes, reverse=True):
        expected.append(loads.index(min(loads)))
        loads[expected[-1]] += size
    assignments, planned_loads = folds.plan_fold_assignments(
        Counter(sizes).items(), fold_count
    )
    actual = [
        batch.cycle[offset % len(batch.cycle)]
        for batch in assignments
        for offset in range(batch.stop - batch.start)
    ]
    assert (actual, planned_loads) == (expected, loads)
    assert len(assignments) <= fold_count * len(set(sizes))


def test_group_folds_rejects_fewer_groups_than_folds(spark):
    with pytest.raises(ValueError, match="5 folds with 4 groups"):
        folds.group_folds(spark.range(100).selectExpr("nullif(id % 5, 0) AS race_id"))


@pytest.mark.parametrize("broadcast_groups", [100, 1])
def test_category_encoding_uses_only_fitted_vocabulary(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", broadcast_groups)
    train_df = create_small_dataframe(
        spark, zip(["牡", "牝", "セ", None]), "sex string"
    )
    test_df = create_small_dataframe(
        spark, zip(["牡", "牝", "セ", None, "牡 ", ""]), "sex string"
    )
    encoded_df = features.with_category_codes(
        test_df, features.fit_vocabulary(train_df, ["sex"]), ["sex"]
    )
    assert {row.sex: row.codes[0] for row in encoded_df.collect()} == {
        "牡": 2,
        "牝": 1,
        "セ": 0,
        None: -1,
        "牡 ": -1,
        "": -1,
    }


def test_profile_reports_missing_columns_and_counts_nan(spark):
    runs_df = create_small_dataframe(
        spark, [(math.nan, ""), (None, " "), (0.0, None)], "margin double, sex string"
    )
    profile = {
        row.column_name: (row.present, row.missing_rows)
        for row in features.profile_columns(runs_df).collect()
    }
    assert len(profile) == 13
    assert (profile["margin"], profile["sex"], profile["race_id"]) == (
        (True, 2),
        (True, 1),
        (False, 3),
    )


def test_bin_edges_define_equal_frequency_bins(spark, data_dir):
    train_pdf, _ = plain.split_non_winners(
        pd.read_parquet(f"{data_dir}/race_runs.parquet")
    )
    edges_pdf = (
        preparation.feature_bin_edges(spark, data_dir).toPandas().sort_values("edge_no")
    )
    assert len(edges_pdf) == 7 * 62
    for feature, feature_pdf in edges_pdf.groupby("feature"):
        values = np.sort(train_pdf[feature].dropna())
        assert (
            set(feature_pdf.value_count) == {len(values)}
            and feature_pdf.edge.isin(values).all()
        )
        assert feature_pdf.edge.is_monotonic_increasing
        assert (
            values.searchsorted(feature_pdf.edge, "left") / len(values)
            <= feature_pdf.edge_no / 63 + 0.002
        ).all()
        assert (
            values.searchsorted(feature_pdf.edge, "right") / len(values)
            >= feature_pdf.edge_no / 63 - 0.002
        ).all()


def test_sample_has_exact_size_and_is_uniform(spark, data_dir):
    eligible_pdf = (
        pd.read_parquet(f"{data_dir}/race_runs.parquet")
        .query("finish_pos > 1")
        .sort_values("row_id")
    )
    sample_pdf = preparation.row_sample(spark, data_dir).toPandas()
    assert (
        sample_pdf.row_id.nunique() == len(sample_pdf) == 5000
        and sample_pdf.row_id.isin(eligible_pdf.row_id).all()
    )
    decile_counts = np.bincount(
        eligible_pdf.row_id.searchsorted(sample_pdf.row_id) * 10 // len(eligible_pdf)
    )
    assert 400 < decile_counts.min() and decile_counts.max() < 600


def test_sample_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(5000).toDF("row_id")

    def sample_ids(df, size, seed):
        return {row.row_id for row in sample_exactly(df, size, seed=seed).collect()}

    assert (
        sample_ids(ids_df, 50, 1)
        == sample_ids(ids_df.repartition(7), 50, 1)
        != sample_ids(ids_df, 50, 2)
    )
    assert sample_ids(ids_df, 6000, 1) == set(range(5000))
