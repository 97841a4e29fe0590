"""Chronological train/test splits: train on earlier rows and test on later ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rankcast.functions.columns import column, quote_identifier, require_columns
from rankcast.operators.joins import join_skewed
from rankcast.operators.labels import is_non_winner
from rankcast.operators.ordering import (
    nulls_last_key,
    find_row_at_quantile,
    running_totals,
)
from rankcast.spec import RACE_SPEC, TRAIN_FRACTION, ColumnSpec


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split. Each side is a plain filter that supports predicate pushdown and needs no shuffle."""

    rows: DataFrame
    early: Column
    late: Column

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.early)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.late)

    @property
    def with_side(self) -> DataFrame:
        """All rows, with ``side`` set to 'train' or 'test'."""
        return self.rows.withColumn("side", when(self.early, "train").otherwise("test"))


def split_by_time(
    df: DataFrame, spec: ColumnSpec = RACE_SPEC, train_share: float = TRAIN_FRACTION
) -> TimeSplit:
    """Assign the earliest ``floor(train_share * n)`` rows to the training set.

    Null times sort last and the row key breaks ties, so the boundary may fall within a day or a
    group; see :func:`prevent_group_leakage`.
    """
    order_cols = _time_order_columns(df, spec, train_share)
    first_test_row = find_row_at_quantile(df, order_cols, train_share)
    if first_test_row is None:
        return TimeSplit(df, lit(True), lit(False))
    is_train, is_test = lit(False), lit(True)
    for name, cutoff in reversed(first_test_row.items()):
        sort_col = column(name)
        if cutoff is None:
            is_train = sort_col.isNotNull() | is_train
            is_test = sort_col.isNull() & is_test
        else:
            is_tied = sort_col == cutoff
            is_train = (sort_col < cutoff) | (is_tied & is_train)
            is_test = (sort_col > cutoff) | sort_col.isNull() | (is_tied & is_test)
    return TimeSplit(df, is_train, is_test)


def with_side_index(
    df: DataFrame, spec: ColumnSpec = RACE_SPEC, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``side``, as assigned by :func:`split_by_time`, and ``side_index``, the zero-based row index within it."""
    keyed_df = df.withColumns(
        {
            "_key": nulls_last_key(_time_order_columns(df, spec, train_share)),
            "_one": lit(1),
        }
    )
    train_size_expr = f"floor({float(train_share)!r}D * _one_total)"
    return running_totals(keyed_df, [], "_key", ["_one"]).selectExpr(
        "* EXCEPT (_key, _one, _one_through, _one_total)",
        f"IF(_one_through <= {train_size_expr}, 'train', 'test') AS side",
        f"_one_through - 1 - IF(_one_through <= {train_size_expr}, 0, {train_size_expr}) AS side_index",
    )


def prevent_group_leakage(split: TimeSplit, spec: ColumnSpec = RACE_SPEC) -> TimeSplit:
    """Move test rows to the training set if their group has a training row, flagging them as ``moved``."""
    df = split.rows.withColumn("_early", coalesce(split.early, lit(False)))
    group_stats_df = df.groupBy(quote_identifier(spec.group)).agg(
        expr("count(*) AS group_rows"),
        expr(
            f"bool_or(_early AND {quote_identifier(spec.group)} IS NOT NULL) AS _group_early"
        ),
    )
    flagged_df = join_skewed(df, group_stats_df, [spec.group]).selectExpr(
        "* EXCEPT (group_rows, _early, _group_early)",
        "_group_early AND NOT _early AS moved",
    )
    return TimeSplit(flagged_df, split.early | col("moved"), split.late & ~col("moved"))


def summarise_split(split: TimeSplit, spec: ColumnSpec = RACE_SPEC) -> DataFrame:
    """Return one row per side with its total row count, non-winner count, and earliest and latest time."""
    df = split.with_side.select(
        "side",
        is_non_winner(split.rows, spec).alias("non_winner"),
        column(spec.time).alias("time"),
    )
    summary_exprs = [
        f"""struct(
            '{side}' AS side,
            count_if(side = '{side}') AS all_rows,
            count_if(side = '{side}' AND non_winner) AS non_winners,
            min(IF(side = '{side}', time, NULL)) AS first_date,
            max(IF(side = '{side}', time, NULL)) AS last_date)"""
        for side in ("train", "test")
    ]
    return df.selectExpr(f"array({', '.join(summary_exprs)}) AS sides").selectExpr(
        "inline(sides)"
    )


def _time_order_columns(
    df: DataFrame, spec: ColumnSpec, train_share: float
) -> list[str]:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    order_cols = [spec.time, *spec.key]
    require_columns(df, order_cols)
    return order_cols
