import math
import random
from datetime import date, datetime, timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from rankcast.functions.columns import literal
from rankcast.operators import joins, ordering
from rankcast.operators.splits import (
    prevent_group_leakage,
    split_by_time,
    summarise_split,
    with_side_index,
)
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import ColumnSpec
from tests.compare import collect_records


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_range_boundaries(spark, descending):
    rng = random.Random(1)
    rows = [
        (group, key / 7, rng.randrange(5))
        for group in ("a", None)
        for key in rng.sample(range(900), 600)
    ]
    df = create_small_dataframe(
        spark, rows, "team string, key double, n bigint"
    ).repartition(5)
    totals = collect_records(
        ordering.running_totals(
            df, ["team"], "key", ["n"], descending=descending, look_ahead=True
        )
    )
    for group in ("a", None):
        group_rows = sorted(
            (row for row in totals if row["team"] == group),
            key=lambda row: row["key"],
            reverse=descending,
        )
        amounts = [row["n"] for row in group_rows]
        assert len(group_rows) == 600
        assert [row["n_through"] for row in group_rows] == list(accumulate(amounts))
        assert [row["n_next"] for row in group_rows] == [*amounts[1:], None]
        assert {row["n_total"] for row in group_rows} == {sum(amounts)}


def test_ranges_stay_small_for_clustered_and_duplicate_keys(spark):
    keys_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0.5D, 0.5D + id * 1e-15) AS key"
    )
    range_sizes_df = (
        ordering.find_ranges(keys_df, "key")
        .assign(keys_df.distinct())
        .groupBy("_range")
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 4000


def test_strings_round_trip_as_sql_literals(spark):
    strings = ["", "it's", "\\", "\\n\n", "\\%_", "${env:HOME}", "$1", "𠮷"]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_strings_are_indexed_in_code_point_order(spark):
    words = [
        "",
        " ",
        '"',
        "\\",
        "'",
        "${env:HOME}",
        "a",
        "ｾ",
        "𠮷",
        *(f"trainer {number:04d}" for number in range(500)),
    ]
    indexed_df = ordering.with_index(
        create_small_dataframe(spark, zip(words), "word string"), [], "word", "at"
    )
    assert {row["word"]: row["at"] for row in collect_records(indexed_df)} == {
        word: index for index, word in enumerate(sorted(words))
    }


TIMES = {
    "date": lambda offset: date(2020, 1, 1) + timedelta(days=offset),
    "timestamp": lambda offset: datetime(2020, 1, 1) + timedelta(microseconds=offset),
    "string": str,
}


@pytest.mark.parametrize("time_type", TIMES)
def test_split_breaks_ties_by_key_on_skewed_time_column(spark, monkeypatch, time_type):
    monkeypatch.setattr(ordering, "DIRECT_SELECTION_ROWS", 10)
    rows = [
        (TIMES[time_type](6 if key % 2 else key % 9), key % 5, -key)
        for key in range(3000)
    ]
    df = create_small_dataframe(
        spark, rows, f"`日付.1` {time_type}, part int, line bigint"
    ).repartition(4)
    split = split_by_time(df, ColumnSpec(key=("part", "line"), time="日付.1"))
    assert {row.line for row in split.train.collect()} == {
        line for _, _, line in sorted(rows)[:2100]
    }
    assert {row.line for row in split.test.collect()} == {
        line for _, _, line in sorted(rows)[2100:]
    }


def test_quantile_selection_terminates_without_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "DIRECT_SELECTION_ROWS", 1)
    monkeypatch.setattr(
        ordering,
        "find_ranges",
        lambda df, column: ordering.KeyRanges(column, "double", []),
    )
    df = create_small_dataframe(
        spark, product([1.0, math.nan], [0, 1, 2]), "time double, id int"
    )
    assert ordering.find_row_at_quantile(df, ["time", "id"], 0.4) == {
        "time": 1.0,
        "id": 2,
    }


@pytest.mark.parametrize(
    ("rows", "share", "early"),
    [(90, 0.7, 62), (90, 1.0, 90), (90, 0.0, 0), (0, 0.7, 0)],
)
def test_split_rounds_train_size_down_and_sorts_null_dates_last(
    spark, rows, share, early
):
    runs_df = spark.range(rows).selectExpr(
        "id AS row_id", "IF(id >= 50, DATE '2020-01-01', NULL) AS race_date"
    )
    expected_order = [*range(50, rows), *range(min(rows, 50))]
    split = split_by_time(runs_df.withColumn("finish_pos", lit(2)), train_share=share)
    assert {row.row_id for row in split.train.collect()} == set(expected_order[:early])
    assert {row.row_id for row in split.test.collect()} == set(expected_order[early:])
    sizes = {row.side: row.all_rows for row in summarise_split(split).collect()}
    assert sizes == {"train": early, "test": rows - early}
    indexed_df = with_side_index(runs_df, train_share=share).orderBy(
        desc("side"), "side_index"
    )
    assert [row.row_id for row in indexed_df.collect()] == expected_order


def test_prevent_group_leakage_ignores_null_group_keys(spark):
    rows = [
        (row_id, race_id, date(2020, 1, 1 + row_id))
        for row_id, race_id in enumerate([None, 1, 1, None, 2, 1])
    ]
    runs_df = create_small_dataframe(
        spark, rows, "row_id bigint, race_id bigint, race_date date"
    )
    split = prevent_group_leakage(split_by_time(runs_df, train_share=0.5))
    assert {row.row_id: row.moved for row in split.train.collect()} == {
        0: False,
        1: False,
        2: False,
        5: True,
    }
    assert {row.row_id for row in split.test.collect()} == {3, 4}


def test_split_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="race_date, row_id"):
        split_by_time(spark.range(3))


@pytest.mark.parametrize("broadcast_groups", [10_000, 5])
def test_join_summary_matches_every_row_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", broadcast_groups)
    monkeypatch.setattr(joins, "HOT_GROUPS", 1)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 10 END AS team"
    )
    summary_df = df.groupBy("team").agg(
        count("*").alias("group_rows"), F.min("id").alias("first")
    )
    min_id_by_team = {row.team: row.first for row in summary_df.collect()}
    joined_rows = joins.join_summary(
        df, joins.materialise_summary(summary_df), ["team"]
    ).collect()
    assert sorted(row.id for row in joined_rows) == list(range(9000))
    assert all(row.first == min_id_by_team[row.team] for row in joined_rows)
