"""Shared DuckDB SQL fragments for the reference queries in the other ``*_sql`` modules.

The common table expression (CTE) lists are meant to follow ``WITH RECURSIVE``. They implement the
definitions directly and are not optimised for performance.
"""

from __future__ import annotations

from rankcast.spec import CATEGORIES, CORE_FEATURES, NUMERIC_FEATURES


def known(name: str) -> str:
    return f"CASE WHEN NOT isnan({name}) THEN {name} END"


CORE_FEATURES_SQL = ", ".join(
    [*(f"{known(name)} AS {name}" for name in NUMERIC_FEATURES), "sex"]
)

# ``sided`` assigns every run to a split; ``train`` and ``test`` hold each split's non-winners.
TRAIN_TEST_CTE = """
ordered AS (
    SELECT *,
           row_number() OVER (ORDER BY race_date NULLS LAST, row_id) - 1 AS time_index,
           CAST(floor(7e-1 * count(*) OVER ()) AS BIGINT) AS cut
    FROM race_runs),
sided AS (SELECT *, CASE WHEN time_index < cut THEN 'train' ELSE 'test' END AS side FROM ordered),
train AS (SELECT * FROM sided WHERE side = 'train' AND finish_pos > 1),
test AS (SELECT * FROM sided WHERE side = 'test' AND finish_pos > 1)"""

# ``candidates`` holds each entry's latest revision, provided that revision is a non-winner.
CANDIDATES_CTE = """
candidates AS (
    SELECT * FROM race_cards
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1 AND finish_pos > 1)"""


def threshold(package_name: str) -> str:
    return f"""(
        SELECT coalesce(CAST(any_value(manifest) ->> 'prob_threshold' AS DOUBLE), 5e-1)
        FROM model_packages WHERE package_name = '{package_name}')"""


def soft_labels_cte(source: str) -> str:
    """Build the ``soft`` CTE, which adds ``gap`` and ``y_soft`` to the non-winners in ``source``."""
    margin = known("margin")
    return f"""
gaps AS (
    SELECT *, CASE WHEN race_id IS NOT NULL
                   THEN {margin} - min({margin}) OVER (PARTITION BY race_id) END AS gap
    FROM {source} WHERE finish_pos > 1),
soft AS (
    SELECT *, CASE WHEN gap IS NOT NULL
                   THEN least(greatest(exp(-3 * gap - 3e-1 * (finish_pos - 2)), 1e-6), 1 - 1e-6) END AS y_soft
    FROM gaps)"""


def auc_cte(
    source: str, group_keys: str, score: str = "pred_prob", label: str = "true_label"
) -> str:
    """Build the ``aucs`` CTE with each group's class counts, mean score and AUC (rank-sum formula)."""
    return f"""
mid_ranks AS (
    SELECT {group_keys}, {score} AS score, {label} AS outcome,
           rank() OVER (PARTITION BY {group_keys} ORDER BY {score})
               + (count(*) OVER (PARTITION BY {group_keys}, {score}) - 1) / 2 AS mid_rank
    FROM {source} WHERE {label} IN (0, 1)),
aucs AS (
    SELECT {group_keys},
           count(*) FILTER (outcome = 1) AS positives,
           count(*) FILTER (outcome = 0) AS negatives,
           avg(score) AS mean_score,
           (sum(mid_rank * outcome) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM mid_ranks GROUP BY {group_keys})"""


def _feature_value_sql(
    row_alias: str, feature_col: str, feature_names: tuple[str, ...]
) -> str:
    return (
        f"CASE {feature_col} "
        + " ".join(f"WHEN '{name}' THEN {row_alias}.{name}" for name in feature_names)
        + " END"
    )


def _goes_left_sql(node_alias: str, numeric_expr: str, category_expr: str) -> str:
    return f"""coalesce(
        CASE {node_alias}.node_kind WHEN 'number' THEN {known(numeric_expr)} <= {node_alias}.threshold
                              ELSE list_contains({node_alias}.left_categories, {category_expr}) END,
        {node_alias}.default_left)"""


def scores(source: str, package_name: str | None = None) -> str:
    """Build the ``scored`` CTE, which adds ``raw_score`` and ``pred_prob`` to ``source`` for one or all packages."""
    goes_left = _goes_left_sql(
        "n",
        _feature_value_sql("r", "n.feature", NUMERIC_FEATURES),
        _feature_value_sql("r", "n.feature", CATEGORIES),
    )
    package_filter = f"package_name = '{package_name}'" if package_name else "true"
    return f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
nodes AS (SELECT * FROM tree_nodes WHERE {package_filter}),
walk AS (
    SELECT row_no, package_name, tree_no, node_no FROM numbered JOIN nodes ON node_no = 0
    UNION ALL
    SELECT row_no, package_name, tree_no, CASE WHEN {goes_left} THEN n.left_child ELSE n.right_child END
    FROM walk JOIN nodes n USING (package_name, tree_no, node_no) JOIN numbered r USING (row_no)
    WHERE n.node_kind <> 'leaf'),
reached AS (
    SELECT row_no, package_name, list(leaf_value ORDER BY tree_no) AS outputs
    FROM walk JOIN nodes USING (package_name, tree_no, node_no)
    WHERE node_kind = 'leaf' GROUP BY row_no, package_name),
scored AS (
    SELECT *, list_reduce(outputs, lambda a, b: a + b) AS raw_score, 1 / (1 + exp(-raw_score)) AS pred_prob
    FROM numbered JOIN reached USING (row_no))"""


def shap_cte(source: str) -> str:
    """Build the current package's :func:`scores` CTEs and ``shap``, with one row per ``row_no`` and ``feature``.

    Feature sets are encoded as bitmasks. A leaf's Shapley values are summed over all subsets of the features
    whose split conditions the row satisfies; every other subset contributes zero at that leaf.
    """
    feature_names = CORE_FEATURES.names
    feature_values_sql = " UNION ALL ".join(
        f"SELECT row_no, '{name}' AS feature, "
        + (
            f"NULL, {name}"
            if name in CATEGORIES
            else f"{known(name)} AS number_value, NULL AS category_value"
        )
        + " FROM numbered"
        for name in feature_names
    )
    passed_mask_sql = " + ".join(
        f"unnest(any_value(bits) FILTER (feature = '{name}'))" for name in feature_names
    )
    feature_sums_sql = ", ".join(
        f"coalesce(sum(term) FILTER (feature = '{name}'), 0) AS {name}"
        for name in feature_names
    )
    return f"""{scores(source, "current")},
paths AS (
    SELECT tree_no, node_no AS leaf_no, node_no, CAST(NULL AS BOOLEAN) AS went_left, 1e0 AS share, cover
    FROM nodes WHERE node_kind = 'leaf'
    UNION ALL
    SELECT n.tree_no, leaf_no, n.node_no, p.node_no = n.left_child, p.cover / n.cover, n.cover
    FROM paths p JOIN nodes n ON n.tree_no = p.tree_no AND p.node_no IN (n.left_child, n.right_child)),
tests AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY n.tree_no, leaf_no) AS leaf, l.leaf_value AS worth, went_left, share, n.*,
           1 << (list_position({list(feature_names)}, n.feature) - 1) AS feature_bit
    FROM paths JOIN nodes n USING (tree_no, node_no)
    JOIN nodes l ON l.tree_no = n.tree_no AND l.node_no = leaf_no
    WHERE went_left IS NOT NULL),
players AS MATERIALIZED (
    SELECT leaf, worth, feature, feature_bit, product(share) AS share,
           CAST(sum(feature_bit) OVER (PARTITION BY leaf) AS INTEGER) AS everyone
    FROM tests GROUP BY leaf, worth, feature, feature_bit),
subsets AS MATERIALIZED (
    SELECT leaf, members, CAST(bit_count(members) AS INTEGER) AS size, CAST(count(*) AS INTEGER) AS depth,
           worth * product(CASE WHEN members & feature_bit = 0 THEN share ELSE 1 END) AS subset_worth
    FROM (SELECT *, unnest(range(everyone + 1)) AS members FROM players)
    WHERE members & everyone = members GROUP BY leaf, worth, members),
terms AS (
    SELECT leaf, pattern.members AS passed, feature,
           s.subset_worth / factorial(s.depth) * CASE
               WHEN s.members & feature_bit > 0 THEN factorial(s.size - 1) * factorial(s.depth - s.size)
               ELSE -factorial(s.size) * factorial(s.depth - s.size - 1) END AS term
    FROM subsets pattern JOIN subsets s USING (leaf) JOIN players USING (leaf)
    WHERE s.members & pattern.members = s.members),
leaf_values AS MATERIALIZED (SELECT leaf, passed, {feature_sums_sql} FROM terms GROUP BY leaf, passed),
feature_values AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY feature, number_value, category_value) AS value_id FROM ({feature_values_sql})),
value_tests AS (
    SELECT value_id, leaf,
           coalesce(min(CASE WHEN {_goes_left_sql("t", "number_value", "category_value")} = went_left
                             THEN feature_bit ELSE 0 END), 0) AS bit
    FROM (SELECT *, unnest((SELECT list(DISTINCT leaf) FROM tests)) AS leaf
          FROM (SELECT DISTINCT value_id, feature, number_value, category_value FROM feature_values))
    LEFT JOIN tests t USING (leaf, feature)
    GROUP BY value_id, leaf),
value_bits AS (SELECT value_id, list(CAST(bit AS UTINYINT) ORDER BY leaf) AS bits FROM value_tests GROUP BY 1),
row_patterns AS (
    SELECT row_no, unnest(range(1, max(len(bits)) + 1)) AS leaf, {passed_mask_sql} AS passed
    FROM feature_values JOIN value_bits USING (value_id) GROUP BY row_no),
wide_shap AS (
    SELECT row_no, {", ".join(f"sum({name}) AS {name}" for name in feature_names)}
    FROM row_patterns JOIN leaf_values USING (leaf, passed) GROUP BY row_no),
shap AS (
    SELECT * FROM wide_shap UNPIVOT (shap FOR feature IN ({", ".join(feature_names)}))
    JOIN feature_values USING (row_no, feature))"""
