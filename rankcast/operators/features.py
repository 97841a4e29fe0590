"""Feature profiling and encoding for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit, percentile_approx, struct
from pyspark.sql.types import DoubleType, FloatType

from rankcast.functions.columns import (
    quote_identifiers,
    column,
    double_array_literal,
    literal,
    number,
    quote_identifier,
    require_columns,
    text,
)
from rankcast.operators.joins import join_summary, materialise_summary
from rankcast.operators.ordering import with_index
from rankcast.operators.partitioning import coalesce_for_sketches
from rankcast.spec import RACE_SPEC, ColumnSpec, Features

QUANTILE_ACCURACY = 2000


def profile_columns(df: DataFrame, spec: ColumnSpec = RACE_SPEC) -> DataFrame:
    """Return one row per expected column with its role, a ``present`` flag and missing-value statistics.

    An absent column is reported as entirely missing instead of failing the job.
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def count_non_missing(name: str):
        if name not in column_types:
            return lit(0)
        return count(
            (
                number
                if isinstance(column_types[name], (DoubleType, FloatType))
                else column
            )(name)
        )

    profile_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(role).alias("column_role"),
            lit(name in column_types).alias("present"),
            count_non_missing(name).alias("filled"),
        )
        for name, role in spec.roles.items()
    ]
    return (
        df.agg(array(*profile_structs).alias("lines"), expr("count(*) AS total_rows"))
        .selectExpr("inline(lines)", "total_rows")
        .selectExpr(
            "* EXCEPT (filled)",
            "total_rows - filled AS missing_rows",
            "try_divide(total_rows - filled, total_rows) AS missing_share",
        )
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``feature``, ``category``) rows with the ``keep`` columns, dropping null categories."""
    require_columns(df, columns)
    pairs = ", ".join(
        f"struct({literal(name)}, CAST({quote_identifier(name)} AS STRING))"
        for name in columns
    )
    unpivot_expr = f"inline(CAST(array({pairs}) AS ARRAY<STRUCT<feature: STRING, category: STRING>>))"
    return df.selectExpr(unpivot_expr, *quote_identifiers(keep)).filter(
        "category IS NOT NULL"
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per feature and category, using exact string matching."""
    return (
        unpivot_categories(df, columns)
        .groupBy("feature", "category")
        .agg(expr("count(*) AS row_count"))
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each feature's categories a zero-based ``code`` in code point order, with no cardinality limit."""
    indexed_df = with_index(
        materialise_summary(category_counts(df, columns)),
        ["feature"],
        "category",
        "code",
    )
    return indexed_df.selectExpr(
        "feature", "category", "CAST(code AS INT) AS code", "row_count"
    )


def _lookup_vocabulary(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``_found``, an array of the vocabulary's ``value_col`` for each column's category (null if unmatched)."""
    require_columns(df, columns)
    vocabulary = materialise_summary(vocabulary)
    lookup_cols = [f"_found{i}" for i in range(len(columns))]
    for name, alias in zip(columns, lookup_cols):
        lookup_df = vocabulary.filter(f"feature = {literal(name)}").selectExpr(
            "category AS _category",
            f"{value_col} AS {alias}",
            "row_count AS group_rows",
        )
        df = join_summary(
            df.withColumn("_category", text(name)), lookup_df, ["_category"]
        )
        df = df.drop("_category", "group_rows")
    return df.withColumn("_found", array(*lookup_cols)).drop(*lookup_cols)


def with_category_codes(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``codes``, an array with one code per column. Null and out-of-vocabulary values are encoded as -1."""
    code_exprs = ", ".join(f"nvl(_found[{i}], -1)" for i in range(len(columns)))
    joined_df = _lookup_vocabulary(df, vocabulary, columns, "code")
    return joined_df.withColumn(
        "codes", expr(f"CAST(array({code_exprs}) AS ARRAY<INT>)")
    ).drop("_found")


def with_unseen_count(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``unseen_values``, the number of ``columns`` holding an out-of-vocabulary value."""
    unseen_flags = [
        f"int({quote_identifier(name)} IS NOT NULL AND _found[{i}] IS NULL)"
        for i, name in enumerate(columns)
    ]
    joined_df = _lookup_vocabulary(df, vocabulary, columns, "row_count")
    return joined_df.withColumn(
        "unseen_values", expr(" + ".join(["0", *unseen_flags]))
    ).drop("_found")


def with_feature_vectors(
    df: DataFrame, vocabulary: DataFrame, features: Features
) -> DataFrame:
    """Add the ``numbers`` and ``codes`` arrays, each in declared feature order."""
    require_columns(df, features.names)
    numeric_array = array(*map(number, features.numeric)).cast("array<double>")
    return with_category_codes(
        df.withColumn("numbers", numeric_array), vocabulary, features.categorical
    )


def quantile_edges(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Estimate the ``bins - 1`` inner edges of equal-frequency bins per feature, using single-pass quantile sketches."""
    require_columns(df, columns)
    probabilities = double_array_literal(edge_no / bins for edge_no in range(1, bins))
    sketches = [
        struct(
            lit(name).alias("feature"),
            percentile_approx(number(name), probabilities, QUANTILE_ACCURACY).alias(
                "edges"
            ),
            count(number(name)).alias("value_count"),
        )
        for name in columns
    ]
    return (
        coalesce_for_sketches(df)
        .agg(array(*sketches).alias("sketches"))
        .selectExpr("inline(sketches)")
        .selectExpr("feature", "posexplode(edges) AS (at, edge)", "value_count")
        .selectExpr("feature", "at + 1 AS edge_no", "edge", "value_count")
    )
