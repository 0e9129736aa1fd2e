"""Shared DuckDB SQL fragments. Each input table must be registered as a view of the same name."""

from collections.abc import Sequence

from fleetlife.schema import (
    DEFAULT_FEATURES,
    SELECTED_SENSORS,
    READINGS,
    RUL_CAP,
    SETTINGS,
)

FEATURES = DEFAULT_FEATURES.names


def format_columns(template: str, columns: Sequence[str], separator: str = ", ") -> str:
    """Substitute each column name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in columns)


def cap_sql(expr: str, cap: str | int = RUL_CAP) -> str:
    """Build SQL that clips `expr` to the upper bound `cap`, preserving nulls."""
    return f"if({expr} > {cap}, {cap}, {expr})"


def clean_readings_sql(table: str) -> str:
    """Build a subquery that replaces non-finite readings with null."""
    return f"(SELECT * REPLACE ({format_columns('if(isfinite({0}), {0}, NULL) AS {0}', READINGS)}) FROM {table})"


def distinct(table: str) -> str:
    """Build a subquery that cleans the readings and drops duplicate rows."""
    return f"(SELECT DISTINCT * FROM {clean_readings_sql(table)})"


def add_rul_labels_sql(relation: str) -> str:
    """Build a subquery that adds `rul` and `rul_capped` labels to run-to-failure histories."""
    rul = "max(cycle_no) OVER (PARTITION BY unit) - cycle_no"
    return f"(SELECT *, {rul} AS rul, least({rul}, {RUL_CAP}) AS rul_capped FROM {relation})"


def max_cycle_sql(table: str) -> str:
    """Build a subquery that returns each unit's maximum cycle number as `last_cycle`."""
    return f"(SELECT unit, max(cycle_no) AS last_cycle FROM {table} GROUP BY unit)"


def unpivot_sql(relation: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots `columns` into `name`, `place` (index in `columns`) and `value`."""
    quoted_names = format_columns("'{0}'", columns)
    return f"""(
        SELECT * EXCLUDE ({format_columns("{0}", columns)}), unnest([{quoted_names}]) AS name,
               unnest(range({len(columns)})) AS place, unnest([{format_columns("{0}", columns)}]) AS value
        FROM {relation})"""


def rolling_features_sql(relation: str) -> str:
    """Build a subquery that computes rolling features. The input must be cleaned and deduplicated."""
    stats_template = (
        "if(count({0}) OVER w = 30, avg({0}) OVER w, NULL) AS {0}_mean, "
        "if(count({0}) OVER w = 30, stddev_samp({0}) OVER w, NULL) AS {0}_std"
    )
    return f"""(
        SELECT unit, cycle_no, {format_columns("{0}", SETTINGS)}, {format_columns(stats_template, SELECTED_SENSORS)}
        FROM {relation}
        WINDOW w AS (PARTITION BY unit ORDER BY cycle_no ROWS 29 PRECEDING))"""


def last_non_null_sql(
    relation: str, columns: Sequence[str], order_by: str = "cycle_no"
) -> str:
    """Build a subquery that returns each unit's maximum cycle number and last non-null value per column."""
    template = f"last({{0}} ORDER BY {order_by}) FILTER ({{0}} IS NOT NULL) AS {{0}}"
    return f"(SELECT unit, max(cycle_no) AS cycle_no, {format_columns(template, columns)} FROM {relation} GROUP BY unit)"


def filter_last_cycle_sql(relation: str) -> str:
    """Build a subquery that keeps only the rows at each unit's last cycle."""
    return f"(SELECT * FROM {relation} QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY unit))"


def traverse_trees_sql(
    relation: str, model_name: str, features: Sequence[str] = FEATURES
) -> str:
    """Build a subquery that finds the leaf each row reaches in each tree of a stored model."""
    return f"""(
        WITH RECURSIVE
        nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
        cells AS MATERIALIZED {unpivot_sql(relation, features)},
        walk AS (
            SELECT unit, cycle_no, nodes.* FROM cells JOIN nodes ON node_no = place WHERE place = 0
            UNION ALL
            SELECT walk.unit, walk.cycle_no, child.*
            FROM walk
            JOIN cells ON cells.unit = walk.unit AND cells.cycle_no = walk.cycle_no AND name = walk.feature
            JOIN nodes child ON child.tree_no = walk.tree_no AND child.node_no =
                if(coalesce(value <= walk.threshold, walk.missing_left), walk.left_no, walk.right_no))
        SELECT unit, cycle_no, tree_no, tree_weight, leaf_value FROM walk WHERE is_leaf)"""


def score_boosted_sql(relation: str) -> str:
    """Build a subquery that scores feature rows with the stored boosted model."""
    return f"""(
        WITH given AS MATERIALIZED {relation}
        SELECT unit, cycle_no, {format_columns("({0} IS NULL)::INT", FEATURES, " + ")} AS n_missing,
               raw_prediction, {cap_sql("raw_prediction")} AS prediction
        FROM given JOIN (
            SELECT unit, cycle_no, sum(tree_weight * leaf_value) AS raw_prediction
            FROM {traverse_trees_sql("given", "boost_window")} GROUP BY ALL
        ) USING (unit, cycle_no))"""


LATEST_FEATURES = last_non_null_sql(
    rolling_features_sql(distinct("test_cycles")), FEATURES
)
