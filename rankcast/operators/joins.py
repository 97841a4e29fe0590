"""Skew-tolerant joins that attach group-level aggregates to each row.

Both joins take a summary with one row per group and that group's size in ``group_rows``. They are
null-safe left joins that add the summary's non-key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from rankcast.functions.columns import quote_identifiers, quote_identifier
from rankcast.sources.storage import reliable_checkpoint

# Maximum row count and byte size for broadcasting an entire summary.
BROADCAST_GROUPS = 100_000
BROADCAST_BYTES = 64 << 20
# Larger summaries broadcast only hot keys: the largest HOT_GROUPS groups that meet the row threshold.
HOT_GROUPS = 4096
HOT_KEY_ROW_THRESHOLD = 1000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Join on typically low-cardinality keys, such as models, broadcasting the summary if it is small enough.

    Args:
        limit: Overrides ``BROADCAST_GROUPS`` for a summary with wide rows.
    """
    local_df = _collect_if_small(summary, limit or BROADCAST_GROUPS)
    if local_df is None:
        return join_skewed(rows, summary, keys)
    value_cols = [name for name in summary.columns if name not in keys]
    if not keys:
        return rows.withColumns(
            {
                name: local_df.select(quote_identifier(name)).scalar()
                for name in value_cols
            }
        )
    joined_df = rows.join(
        broadcast(_prefix_columns(local_df, "_few_")),
        expr(_null_safe_join_condition(keys, "_few_")),
        "left",
    )
    value_exprs = [
        f"{quote_identifier('_few_' + name)} AS {quote_identifier(name)}"
        for name in value_cols
    ]
    return joined_df.selectExpr(*quote_identifiers(rows.columns), *value_exprs)


def join_skewed(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on potentially skewed keys whose cardinality grows with the data, such as races.

    Hot keys use a broadcast join, and salting keeps their rows spread across partitions. Other keys use a
    shuffle join: each is either below the row threshold or holds less than ``1 / HOT_GROUPS`` of all rows.
    """
    # Referencing group_rows in both branches lets Spark reuse one aggregation.
    summary = summary.filter("group_rows > 0")
    large_groups_df = summary.filter(f"group_rows >= {HOT_KEY_ROW_THRESHOLD}")
    hot_keys_df = large_groups_df.orderBy(
        desc("group_rows"), *quote_identifiers(keys)
    ).limit(HOT_GROUPS)
    # This salt is always -1. A literal would be constant-folded and dropped from the shuffle key.
    salted_summary_df = _prefix_columns(summary, "_rest_").withColumn(
        "_rest_salt", expr("IF(_rest_group_rows > 0, -1, -2)")
    )
    joined_df = (
        rows.join(
            broadcast(_prefix_columns(hot_keys_df, "_top_")),
            expr(_null_safe_join_condition(keys, "_top_")),
            "left",
        )
        .withColumn(
            "_salt", expr("IF(_top_group_rows IS NULL, -1, spark_partition_id())")
        )
        .join(
            salted_summary_df,
            expr(f"{_null_safe_join_condition(keys, '_rest_')} AND _salt = _rest_salt"),
            "left",
        )
    )
    value_exprs = [
        f"coalesce({quote_identifier('_top_' + name)}, {quote_identifier('_rest_' + name)}) AS {quote_identifier(name)}"
        for name in summary.columns
        if name not in keys
    ]
    return joined_df.selectExpr(*quote_identifiers(rows.columns), *value_exprs)


def materialise_summary(summary: DataFrame) -> DataFrame:
    """Materialise a summary and truncate its lineage: collect it if it is small enough, otherwise checkpoint it."""
    local_df = _collect_if_small(summary, BROADCAST_GROUPS)
    return reliable_checkpoint(summary) if local_df is None else local_df


def _collect_if_small(summary: DataFrame, limit: int) -> DataFrame | None:
    table = summary.limit(limit + 1).toArrow()
    if table.num_rows > limit or table.nbytes > BROADCAST_BYTES:
        return None
    return summary.sparkSession.createDataFrame(table, summary.schema)


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))


def _null_safe_join_condition(keys: Sequence[str], prefix: str) -> str:
    return " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(prefix + key)}" for key in keys
    )
