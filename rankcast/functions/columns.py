"""Helpers for quoting column names and casting values consistently."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from rankcast.spec import Features


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that dots, brackets and non-ASCII letters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(value: str) -> str:
    """Return a SQL string literal. Dollar signs are also escaped because Spark expands ``${...}`` even in strings."""
    return (
        "'" + value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\044") + "'"
    )


def column(name: str) -> Column:
    return col(quote_identifier(name))


def to_expr_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def number(name: str) -> Column:
    """Cast a column to double and replace NaN with null, since Spark sorts NaN above every number."""
    return expr(f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)")


def text(name: str) -> Column:
    return expr(f"CAST({quote_identifier(name)} AS STRING)")


def cast_features(features: Features) -> list[Column]:
    """Cast categorical features to string and the rest to double, preserving names and order."""
    return [
        (text if name in features.categorical else number)(name).alias(name)
        for name in features.names
    ]


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({quote_identifier(name)})"
    micros_per_day = 86_400_000_000
    return expr(
        f"date_from_unix_date(CAST(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day} AS INT))"
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any missing columns. Matching is case-sensitive."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")
