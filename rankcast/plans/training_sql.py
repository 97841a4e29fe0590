"""DuckDB reference query for boosted stumps, the only fully specified fit in :mod:`rankcast.plans.training`."""

from rankcast.plans.inputs_sql import TRAIN_TEST_CTE, known, soft_labels_cte
from rankcast.spec import NUMERIC_FEATURES


def _soft_threshold_sql(residual_sum: str) -> str:
    return f"(sign({residual_sum}) * greatest(abs(CAST({residual_sum} AS DOUBLE)) - 1e-1, 0))"


def _stump_cte(no: int) -> str:
    """Build the ``stump<no>`` and ``residuals<no>`` CTEs. Decimal sums give equivalent splits identical gains."""
    return f"""
cells{no} AS (
    SELECT feature_no, value, count(*) AS n, sum(CAST(residual AS DECIMAL(18, 14))) AS g
    FROM (SELECT residual, generate_subscripts(numbers, 1) AS feature_no, unnest(numbers) AS value
          FROM residuals{no - 1})
    GROUP BY feature_no, value),
cuts{no} AS (
    SELECT feature_no, value, default_left,
           sum(n) OVER so_far AS left_n, sum(n) OVER whole - left_n AS right_n,
           sum(g) OVER so_far AS left_g, sum(g) OVER whole - left_g AS right_g
    FROM (SELECT *, unnest([false, true]) AS default_left FROM cells{no})
    WINDOW whole AS (PARTITION BY feature_no, default_left),
           so_far AS (PARTITION BY feature_no, default_left ORDER BY (value IS NULL) <> default_left, value)),
stump{no} AS MATERIALIZED (
    SELECT feature_no, value AS threshold, default_left, CAST(left_n AS BIGINT) AS left_rows,
           1e-1 * {_soft_threshold_sql("left_g")} / (left_n + 1) AS left_value,
           1e-1 * {_soft_threshold_sql("right_g")} / (right_n + 1) AS right_value,
           {_soft_threshold_sql("left_g")} ** 2 / (left_n + 1) + {_soft_threshold_sql("right_g")} ** 2 / (right_n + 1)
               - {_soft_threshold_sql("left_g + right_g")} ** 2 / (left_n + right_n + 1) AS gain
    FROM cuts{no} WHERE value IS NOT NULL AND least(left_n, right_n) >= 20 AND gain > 0
    ORDER BY gain DESC, feature_no, value, default_left LIMIT 1),
residuals{no} AS MATERIALIZED (
    SELECT numbers, residual - CASE WHEN coalesce(numbers[feature_no] <= threshold, default_left)
                                    THEN left_value ELSE right_value END AS residual
    FROM residuals{no - 1} JOIN stump{no} ON gain > 0)"""


def _round_summary_sql(no: int) -> str:
    return f"""
SELECT {no} AS round_no, {list(NUMERIC_FEATURES)}[feature_no] AS feature, * EXCLUDE (feature_no),
       (SELECT avg(residual ** 2) FROM residuals{no}) AS train_mse
FROM stump{no}"""


BOOSTED_STUMPS = f"""
WITH {TRAIN_TEST_CTE}, {soft_labels_cte("train")},
residuals0 AS MATERIALIZED (
    SELECT [{", ".join(map(known, NUMERIC_FEATURES))}] AS numbers, y_soft - avg(y_soft) OVER () AS residual
    FROM soft WHERE y_soft IS NOT NULL),
{",".join(map(_stump_cte, range(1, 11)))}
{" UNION ALL ".join(map(_round_summary_sql, range(1, 11)))}"""
