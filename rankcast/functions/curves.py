"""Expressions over learning curves, stored as arrays with one AUC per boosting round."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rankcast.functions.columns import quote_identifier


def early_stop(curve_col: str, patience: int) -> Column:
    """Apply early stopping to a curve and return a struct of ``stop_round``, ``best_round`` and ``best_auc``.

    Stops after ``patience`` consecutive rounds without a strict improvement in AUC.
    """
    return expr(f"""aggregate(
            {quote_identifier(curve_col)},
            struct(0 AS stop_round, 0 AS best_round, double('-inf') AS best_auc),
            (seen, auc) -> IF(
                seen.stop_round - seen.best_round >= {int(patience)},
                seen,
                struct(
                    seen.stop_round + 1 AS stop_round,
                    IF(auc > seen.best_auc, seen.stop_round + 1, seen.best_round) AS best_round,
                    greatest(auc, seen.best_auc) AS best_auc)))""")
