"""DuckDB reference SQL for the queries in `feed`. For streams, it gives the result after all input is processed."""

from fleetlife.queries.shared_sql import (
    filter_last_cycle_sql,
    score_boosted_sql,
    cap_sql,
    clean_readings_sql,
    distinct,
    format_columns,
    add_rul_labels_sql,
    last_non_null_sql,
    rolling_features_sql,
    unpivot_sql,
)
from fleetlife.schema import SELECTED_SENSORS, READINGS

_VALID_MESSAGES = f"(SELECT DISTINCT * FROM {clean_readings_sql('cycle_feed')} WHERE unit IS NOT NULL AND cycle_no >= 1)"

DEDUPLICATED_MESSAGES = f"""
SELECT unit, cycle_no, msg_id, sent_at, {format_columns("{0}", READINGS)}
FROM {_VALID_MESSAGES} QUALIFY msg_id = max(msg_id) OVER (PARTITION BY unit, cycle_no)
"""

MERGED_HISTORY = f"""
WITH winners AS (SELECT * EXCLUDE (sent_at) FROM ({DEDUPLICATED_MESSAGES})), stored AS {distinct("test_cycles")}
SELECT unit, cycle_no, change_kind, msg_id, {format_columns("{0}", READINGS)}
FROM (
    SELECT *, 'inserted' AS change_kind FROM winners ANTI JOIN stored USING (unit, cycle_no)
    UNION ALL BY NAME SELECT *, 'updated' AS change_kind FROM winners SEMI JOIN stored USING (unit, cycle_no)
    UNION ALL BY NAME SELECT *, 'kept' AS change_kind FROM stored ANTI JOIN winners USING (unit, cycle_no))
"""

CHANGED_FEATURES = f"""
WITH merged AS MATERIALIZED ({MERGED_HISTORY})
SELECT * FROM {rolling_features_sql("merged")} SEMI JOIN (
    SELECT * FROM merged
    QUALIFY count(msg_id) OVER (PARTITION BY unit ORDER BY cycle_no ROWS 29 PRECEDING) > 0
) USING (unit, cycle_no)
"""

LABELLED_FAILURES = f"""
SELECT * EXCLUDE (change_kind, msg_id)
FROM {add_rul_labels_sql(f"({MERGED_HISTORY})")} SEMI JOIN failure_notices USING (unit)
"""

_RECEIVED_DAY = "make_timestamp(epoch_us(received_at))::DATE"

# Treat each daily snapshot of a machine as a separate unit for rolling features and scoring.
DAILY_PREDICTIONS = f"""
WITH messages AS MATERIALIZED (SELECT *, {_RECEIVED_DAY} AS received_day FROM {_VALID_MESSAGES}),
views AS MATERIALIZED (
    SELECT unit AS machine, received_day AS as_of_day, min(msg_id) AS view_id FROM messages GROUP BY ALL),
known AS MATERIALIZED (
    SELECT view_id AS unit, cycle_no, {format_columns("{0}", READINGS)}
    FROM (FROM messages UNION ALL BY NAME FROM {distinct("test_cycles")}) offered
    JOIN views ON machine = offered.unit AND coalesce(received_day <= as_of_day, true)
    QUALIFY row_number() OVER (PARTITION BY view_id, cycle_no ORDER BY msg_id DESC NULLS LAST) = 1),
lifetimes AS (
    SELECT unit AS machine, max(cycle_no) AS lifetime
    FROM ({MERGED_HISTORY}) SEMI JOIN failure_notices USING (unit) GROUP BY ALL)
SELECT machine AS unit, as_of_day, cycle_no, n_missing = 0 AS is_complete, prediction,
       {cap_sql("lifetime - cycle_no")} AS rul
FROM {score_boosted_sql(filter_last_cycle_sql(rolling_features_sql("known")))} scored
JOIN views ON view_id = scored.unit LEFT JOIN lifetimes USING (machine)
"""

LOAD_AUDIT = f"""
WITH fates AS (
    SELECT DISTINCT msg_id, unit, {_RECEIVED_DAY} AS load_day,
           coalesce(unit IS NOT NULL AND cycle_no >= 1, false) AS is_valid,
           msg_id IN (SELECT msg_id FROM ({DEDUPLICATED_MESSAGES})) AS is_kept
    FROM cycle_feed)
SELECT load_day, count(*) AS n_messages, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (is_valid AND NOT is_kept) AS n_removed,
       count(DISTINCT unit) FILTER (is_kept) AS n_units
FROM fates GROUP BY load_day
"""

LIVE_READINGS = (
    f"SELECT * FROM {last_non_null_sql(_VALID_MESSAGES, READINGS, 'cycle_no, msg_id')}"
)

LIVE_FEATURES = f"SELECT * FROM {filter_last_cycle_sql(rolling_features_sql(f'({DEDUPLICATED_MESSAGES})'))}"

LIVE_PREDICTIONS = f"""
SELECT unit, cycle_no, n_missing = 0 AS is_complete, prediction
FROM {score_boosted_sql(filter_last_cycle_sql(rolling_features_sql(f"({MERGED_HISTORY})")))} SEMI JOIN {_VALID_MESSAGES} USING (unit)
"""

DAILY_DRIFT = f"""
WITH scales AS (
    SELECT name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM {unpivot_sql(distinct("train_cycles"), SELECTED_SENSORS)} GROUP BY name),
days AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, name, count(*) AS n_values,
           avg(value) AS mean_value
    FROM {unpivot_sql(_VALID_MESSAGES, SELECTED_SENSORS)} WHERE sent_at IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT sent_day, name AS sensor, n_values, mean_value, (mean_value - mean) / scale AS drift
FROM days LEFT JOIN scales USING (name)
"""

FAILURE_LIFETIMES = f"""
SELECT unit, min(reported_at) AS first_reported_at, count(DISTINCT notice_id) AS n_notices,
       (SELECT max(cycle_no) FROM ({MERGED_HISTORY}) merged WHERE merged.unit = notice.unit) AS lifetime
FROM failure_notices notice WHERE unit IS NOT NULL GROUP BY unit
"""
