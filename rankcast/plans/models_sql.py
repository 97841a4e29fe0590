"""DuckDB reference queries for :mod:`rankcast.plans.models`."""

_MANIFESTS_CTE = """
objects AS (
    SELECT package_name,
           CASE WHEN json_valid(manifest) THEN CASE json_type(manifest) WHEN 'OBJECT' THEN manifest END END
               AS body
    FROM model_packages),
manifests AS (SELECT *, CAST(body -> 'feature_names' AS VARCHAR[]) AS feature_names FROM objects)"""

_RANKED_FEATURES_CTE = f"""{_MANIFESTS_CTE},
totals AS (
    SELECT package_name, feature, coalesce(sum(gain), 0) AS gain, count(gain) AS splits
    FROM (SELECT package_name, unnest(feature_names) AS feature FROM manifests)
    LEFT JOIN (SELECT * FROM tree_nodes WHERE node_kind <> 'leaf') USING (package_name, feature)
    GROUP BY package_name, feature),
ranked AS (
    SELECT *, CAST(row_number() OVER (
                  PARTITION BY package_name, importance_type ORDER BY importance DESC, feature
              ) AS INTEGER) AS place
    FROM (SELECT package_name, unnest(['gain', 'split']) AS importance_type, feature,
                 unnest([gain, splits]) AS importance
          FROM totals))"""

FEATURE_IMPORTANCE = f"""
WITH {_RANKED_FEATURES_CTE}
SELECT package_name, feature, importance, place FROM ranked WHERE importance_type = 'gain' AND place <= 30"""

IMPORTANCE_COMPARISON = (
    f"WITH {_RANKED_FEATURES_CTE} SELECT * FROM ranked WHERE place <= 20"
)

PACKAGE_LOAD_CHECK = f"""
WITH {_MANIFESTS_CTE},
sizes AS (SELECT package_name, count(DISTINCT tree_no) AS found FROM tree_nodes GROUP BY package_name)
SELECT package_name,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN feature_names IS NULL THEN 'no_feature_names'
            WHEN found IS NULL THEN 'no_trees'
            WHEN NOT list_has_all((SELECT list(column_name) FROM (DESCRIBE race_cards)), feature_names)
                THEN 'unknown_feature'
            WHEN CAST(body ->> 'num_trees' AS BIGINT) <> found THEN 'tree_count_differs'
            ELSE 'ok' END AS status,
       CAST(coalesce(found, 0) AS INTEGER) AS trees,
       CAST(len(feature_names) AS INTEGER) AS features,
       CASE WHEN feature_names IS NOT NULL
            THEN CAST(coalesce(json_array_length(body -> 'cat_cols'), 0) AS INTEGER) END AS category_features,
       CASE WHEN feature_names IS NOT NULL
            THEN coalesce(CAST(body ->> 'prob_threshold' AS DOUBLE), 5e-1) END AS prob_threshold
FROM manifests LEFT JOIN sizes USING (package_name)"""
