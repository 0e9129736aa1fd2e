"""DuckDB reference SQL for the queries in `scoring`."""

from fleetlife.queries.shared_sql import (
    FEATURES,
    LATEST_FEATURES,
    score_boosted_sql,
    cap_sql,
    distinct,
    traverse_trees_sql,
    rolling_features_sql,
    unpivot_sql,
)
from fleetlife.schema import RAW_FEATURES

LATEST_PREDICTIONS = f"SELECT * FROM {score_boosted_sql(LATEST_FEATURES)}"

CYCLE_PREDICTIONS = f"""
SELECT unit, cycle_no, n_missing = 0 AS is_complete, prediction
FROM {score_boosted_sql(rolling_features_sql(distinct("test_cycles")))}
"""

FOREST_SPREAD = f"""
SELECT unit, cycle_no, sum(tree_weight * leaf_value) AS prediction, stddev_pop(leaf_value) AS tree_std
FROM {traverse_trees_sql(distinct("test_cycles"), "forest_raw", RAW_FEATURES)} GROUP BY ALL
"""

SHORTEST_LIFE_UNITS = f"""
SELECT (row_number() OVER (ORDER BY prediction, unit))::INT AS rank_no, *
FROM (SELECT unit, cycle_no, round(prediction, 6) AS prediction FROM ({LATEST_PREDICTIONS}))
QUALIFY rank_no <= 100
"""

STAGED_ERROR = f"""
WITH stages AS (
    SELECT tree_no, rul, sum(tree_weight * leaf_value) OVER (PARTITION BY unit ORDER BY tree_no) AS output
    FROM {traverse_trees_sql(LATEST_FEATURES, "boost_window")} JOIN test_truth USING (unit)),
misses AS (SELECT tree_no, {cap_sql("output")} - {cap_sql("rul")} AS miss FROM stages)
SELECT tree_no, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM model_nodes LEFT JOIN misses USING (tree_no)
WHERE model_name = 'boost_window' AND node_no = 0 GROUP BY tree_no
"""

# Apply the exact Shapley formula per leaf: sum over all subsets of the other features on the leaf's path.
SHAPLEY_VALUES = f"""
WITH RECURSIVE
nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE model_name = 'boost_window'),
cells AS MATERIALIZED (SELECT unit, name AS feature, value FROM {unpivot_sql(LATEST_FEATURES, FEATURES)}),
edges AS MATERIALIZED (
    SELECT parent.tree_no, parent.node_no AS parent_no, child.node_no AS child_no, child.is_leaf,
           parent.feature, parent.threshold, parent.missing_left,
           child.node_no = parent.left_no AS goes_left, child.cover / parent.cover AS share
    FROM nodes parent JOIN nodes child
        ON child.tree_no = parent.tree_no AND child.node_no IN (parent.left_no, parent.right_no)
    WHERE NOT parent.is_leaf),
paths AS (
    SELECT child_no AS node_no, * FROM edges WHERE is_leaf
    UNION ALL
    SELECT node_no, edges.*
    FROM paths JOIN edges ON edges.tree_no = paths.tree_no AND edges.child_no = paths.parent_no),
factors AS (
    SELECT unit, tree_no, node_no, feature, product(share) AS if_unknown,
           bool_and(coalesce(value <= threshold, missing_left) = goes_left)::INT AS if_known
    FROM paths JOIN cells USING (feature) GROUP BY ALL),
patterns AS (
    SELECT tree_no, node_no, path, len(path)::INT AS d, list(unit) AS units
    FROM (
        SELECT unit, tree_no, node_no,
               list(struct_pack(feature, if_unknown, if_known) ORDER BY feature) AS path
        FROM factors GROUP BY ALL)
    GROUP BY ALL),
effects AS (
    SELECT tree_no, node_no, units, path[i].feature AS feature,
           (path[i].if_known - path[i].if_unknown) * list_sum([
               factorial(bit_count(known)) * factorial(d - 1 - bit_count(known)) / factorial(d)
               * list_product([
                   CASE WHEN j = i THEN 1 WHEN (known >> (j - 1)) & 1 = 1 THEN path[j].if_known
                        ELSE path[j].if_unknown END
                   FOR j IN range(1, d + 1)])
               FOR known IN [subset FOR subset IN range(1 << d) IF (subset >> (i - 1)) & 1 = 0]]) AS effect
    FROM (SELECT *, unnest(range(1, d + 1)) AS i FROM patterns)),
totals AS (
    SELECT unit, feature, sum(tree_weight * leaf_value * effect) AS shap_value
    FROM (SELECT unnest(units) AS unit, * EXCLUDE (units) FROM effects)
    JOIN (SELECT * EXCLUDE (feature) FROM nodes) USING (tree_no, node_no) GROUP BY ALL),
base AS (
    SELECT sum(tree_weight * leaf_value * cover) / sum(cover) AS mean
    FROM nodes WHERE is_leaf GROUP BY tree_no)
SELECT unit, feature, value AS feature_value, coalesce(shap_value, 0) AS shap_value,
       (SELECT sum(mean) FROM base) AS base_value
FROM cells LEFT JOIN totals USING (unit, feature)
"""

FEATURE_IMPORTANCE = f"""
SELECT (row_number() OVER (ORDER BY round(mean_abs_shap, 9) DESC, feature))::INT AS rank_no, *
FROM (SELECT feature, avg(abs(shap_value)) AS mean_abs_shap FROM ({SHAPLEY_VALUES}) GROUP BY feature)
QUALIFY rank_no <= 20
"""

EFFECT_BY_DECILE = f"""
SELECT feature, if(feature_value IS NULL, -1, 10 * n_smaller // nullif(n_known, 0))::INT AS decile,
       count(*) AS n_units, avg(shap_value) AS mean_shap
FROM (
    SELECT *, count(feature_value) OVER (PARTITION BY feature) AS n_known,
           rank() OVER (PARTITION BY feature ORDER BY round(feature_value, 6) NULLS LAST) - 1 AS n_smaller
    FROM ({SHAPLEY_VALUES}))
GROUP BY ALL
"""

WORST_CASE_EXPLANATIONS = f"""
WITH pairs AS (
    SELECT unit, {cap_sql("rul")} AS rul, prediction FROM ({LATEST_PREDICTIONS}) JOIN test_truth USING (unit)),
worst AS (
    SELECT *, (row_number() OVER (ORDER BY round(abs(prediction - rul), 6) DESC, unit))::INT AS error_rank
    FROM pairs WHERE rul IS NOT NULL QUALIFY error_rank <= 10)
SELECT error_rank,
       (row_number() OVER (PARTITION BY unit ORDER BY round(abs(shap_value), 6) DESC, feature))::INT
           AS feature_rank,
       unit, rul, prediction, feature, shap_value
FROM worst JOIN ({SHAPLEY_VALUES}) USING (unit)
QUALIFY feature_rank <= 3
"""
