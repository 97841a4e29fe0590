"""Binning of column values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def with_bin_index(
    df: DataFrame,
    output_col: str,
    num_edges: int,
    edge_predicate: Callable[[str, int], str],
) -> DataFrame:
    """Add the bin index: how many of the ascending edges, numbered 1 to ``num_edges``, each row's value is past.

    Uses an unrolled binary search with one column per step. Unlike a higher-order function, the chained
    expressions compile to straight-line code.

    Args:
        edge_predicate: Takes a SQL expression for an edge number and the step size it is an odd multiple of.
            Returns a SQL predicate for whether the value is past that edge. Null is treated as false.
    """
    index_expr, steps = "0", {}
    for step in (1 << bit for bit in reversed(range(num_edges.bit_length()))):
        edge_no = f"({index_expr} + {step})"
        steps[f"_step{step}"] = (
            f"{index_expr} + IF({edge_no} <= {num_edges} AND {edge_predicate(edge_no, step)}, {step}, 0)"
        )
        index_expr = f"_step{step}"
    step_exprs = [f"{expression} AS {alias}" for alias, expression in steps.items()]
    return df.selectExpr("*", *step_exprs, f"{index_expr} AS {output_col}").drop(*steps)


def equal_width_edge(edge_no: str, bins: int) -> str:
    """Return SQL for one edge of ``bins`` equal-width bins between the ``low`` and ``high`` columns."""
    return f"(low + ({edge_no}) * ((high - low) / {int(bins)}))"


def with_equal_width_bin(
    df: DataFrame, value_expr: str, bins: int, *, right_closed: bool
) -> DataFrame:
    """Add a zero-based ``bin_no`` for the bins defined by :func:`equal_width_edge`.

    Values are compared directly with the edges. Dividing by the bin width instead could round a value
    that lies exactly on an edge into either bin.
    """
    comparison = f"{value_expr} {'>' if right_closed else '>='}"
    return with_bin_index(
        df,
        "bin_no",
        bins - 1,
        lambda edge_no, _: f"{comparison} {equal_width_edge(edge_no, bins)}",
    )
