"""DuckDB reference SQL for the queries in `features`."""

from fleetlife.queries.shared_sql import (
    FEATURES,
    LATEST_FEATURES,
    filter_last_cycle_sql,
    cap_sql,
    clean_readings_sql,
    distinct,
    format_columns,
    add_rul_labels_sql,
    max_cycle_sql,
    last_non_null_sql,
    rolling_features_sql,
)
from fleetlife.schema import RAW_FEATURES, READINGS

UNIT_LIFETIMES = (
    "SELECT unit, max(cycle_no) AS lifetime FROM train_cycles GROUP BY unit"
)

RUL_LABELS = f"""
SELECT unit, cycle_no, cycle_no + rul AS lifetime, rul, rul_capped FROM {add_rul_labels_sql(distinct("train_cycles"))}
"""

SERVICE_CYCLE_LABELS = f"""
SELECT *, {cap_sql("rul")} AS rul_capped
FROM (
    SELECT DISTINCT unit, cycle_no, last_cycle, rul + last_cycle - cycle_no AS rul
    FROM test_cycles JOIN {max_cycle_sql("test_cycles")} USING (unit) LEFT JOIN test_truth USING (unit))
"""

RAW_FEATURE_TABLE = f"""
SELECT unit, cycle_no, {format_columns("{0}", RAW_FEATURES)}, rul FROM {add_rul_labels_sql(distinct("train_cycles"))}
"""

_STANDARDIZED = """
({0} - (SELECT avg({0}) FROM train)) / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM train) AS {0}
"""

STANDARDIZED_FEATURES = f"""
WITH train AS MATERIALIZED {distinct("train_cycles")}
SELECT split, unit, cycle_no, {format_columns(_STANDARDIZED, RAW_FEATURES)}
FROM (
    SELECT 'train' AS split, * FROM train
    UNION ALL SELECT 'test', * FROM {filter_last_cycle_sql(distinct("test_cycles"))})
"""

ROLLING_FEATURE_TABLE = f"SELECT * FROM {rolling_features_sql(distinct('test_cycles'))}"

TRAINING_SET = f"""
SELECT * FROM {add_rul_labels_sql(rolling_features_sql(distinct("train_cycles")))} WHERE {format_columns("{0} IS NOT NULL", FEATURES, " AND ")}
"""

SCORING_SET = f"""
SELECT *, {cap_sql("rul")} AS rul_capped FROM {LATEST_FEATURES} LEFT JOIN test_truth USING (unit)
"""

LAST_CYCLE_ROWS = (
    f"SELECT * FROM {filter_last_cycle_sql(clean_readings_sql('test_cycles'))}"
)

LAST_VALID_READINGS = (
    f"SELECT * FROM {last_non_null_sql(clean_readings_sql('test_cycles'), READINGS)}"
)
