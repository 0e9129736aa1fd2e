"""DuckDB reference SQL for the queries in `exploration`."""

from fleetlife.queries.shared_sql import (
    FEATURES,
    clean_readings_sql,
    distinct,
    format_columns,
    add_rul_labels_sql,
    max_cycle_sql,
    rolling_features_sql,
    unpivot_sql,
)
from fleetlife.schema import EXCLUDED_SENSORS, SELECTED_SENSORS, RAW_FEATURES, SENSORS

_LABELLED_STORED_ROWS = add_rul_labels_sql(clean_readings_sql("train_cycles"))
_LABELLED_DISTINCT_CYCLES = add_rul_labels_sql(distinct("train_cycles"))


def _correlation(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"if(min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}, corr({x}, {y}), NULL)"


LABELLED_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY unit, cycle_no))::INT AS position_no, * EXCLUDE (rul_capped),
       count(*) OVER () AS n_rows, 27 AS n_columns, count(DISTINCT unit) OVER () AS n_units
FROM {_LABELLED_STORED_ROWS} QUALIFY position_no <= 5
"""

LIFETIME_SUMMARY = f"""
SELECT count(*) AS n_units, avg(last_cycle) AS mean_life, stddev_samp(last_cycle) AS std_life,
       min(last_cycle) AS min_life, quantile_cont(last_cycle, 0.25) AS p25,
       quantile_cont(last_cycle, 0.5) AS p50, quantile_cont(last_cycle, 0.75) AS p75,
       max(last_cycle) AS max_life
FROM {max_cycle_sql("train_cycles")}
"""

VARIANCE_RANKING = f"""
SELECT name AS sensor, n_values, variance,
       (row_number() OVER (ORDER BY variance NULLS LAST, place))::INT AS rank_no
FROM (
    SELECT name, place, count(value) AS n_values, var_samp(value) * (min(value) < max(value))::INT AS variance
    FROM {unpivot_sql(_LABELLED_STORED_ROWS, SENSORS)} GROUP BY ALL)
"""

RUL_CORRELATION_RANKING = f"""
SELECT name AS sensor, n_values, correlation,
       (row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, place))::INT AS rank_no
FROM (
    SELECT name, place, count(value) AS n_values, {_correlation("value", "rul")} AS correlation
    FROM {unpivot_sql(_LABELLED_STORED_ROWS, SENSORS)} GROUP BY ALL)
"""

CORRELATION_MATRIX = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM {clean_readings_sql("train_cycles")}),
cells AS MATERIALIZED (SELECT row_no, name, value FROM {unpivot_sql("numbered", SENSORS)}),
names AS (SELECT 0 AS row_no, unnest({list(SENSORS)}) AS name),
padded AS (FROM cells UNION ALL BY NAME FROM names)
SELECT a.name AS sensor_a, b.name AS sensor_b, count(a.value + b.value) AS n_pairs,
       {_correlation("a.value", "b.value")} AS correlation
FROM padded a JOIN padded b USING (row_no) GROUP BY ALL
"""

RUL_HISTOGRAM = f"""
WITH labels AS MATERIALIZED (SELECT rul FROM {_LABELLED_STORED_ROWS}),
span AS (
    SELECT if(min(rul) = max(rul), 0.5, 0)::DOUBLE AS margin, min(rul) - margin AS a, max(rul) + margin AS b
    FROM labels HAVING count(*) > 0),
bins AS (
    SELECT bin_no::INT AS bin_no, a + bin_no * ((b - a) / 30) AS lo,
           if(bin_no = 29, b, a + (bin_no + 1) * ((b - a) / 30)) AS hi
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM span))
SELECT *, (SELECT count(*) FROM labels WHERE rul >= lo AND (rul < hi OR bin_no = 29)) AS n_rows FROM bins
"""

RUL_DENSITY = f"""
WITH labels AS MATERIALIZED (SELECT rul FROM {_LABELLED_STORED_ROWS}),
span AS (
    SELECT count(*) AS n, min(rul) AS a, max(rul) AS b, stddev_samp(rul) * pow(n, -0.2) AS h
    FROM labels HAVING min(rul) < max(rul)),
points AS (
    SELECT *, a + point_no * ((b - a) / 199) AS x FROM (SELECT *, unnest(range(200)) AS point_no FROM span)),
smoothed AS (
    SELECT *, (SELECT avg(exp(-pow((x - rul) / h, 2) / 2)) FROM labels) / (h * sqrt(2 * pi())) AS density
    FROM points)
SELECT point_no::INT AS point_no, x, density, density * n * (b - a) / 30 AS scaled_count FROM smoothed
"""

CONSTANT_SENSOR_AUDIT = f"""
WITH frequencies AS (SELECT name, value, count(value) AS n FROM {unpivot_sql(_LABELLED_STORED_ROWS, SENSORS)} GROUP BY ALL)
SELECT name AS sensor, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, max(n) / nullif(sum(n), 0) AS top_share,
       n_distinct <= 1 AS is_constant, name IN {EXCLUDED_SENSORS} AS is_excluded,
       is_constant = is_excluded AS list_agrees
FROM frequencies GROUP BY name
"""


def _history_quality(split: str) -> str:
    return f"""
    SELECT '{split}' AS split, *
    FROM (SELECT unit, count(*) AS n_rows FROM {split}_cycles GROUP BY unit)
    JOIN (
        SELECT unit, count(*) AS n_cycles, min(cycle_no) AS first_cycle, max(cycle_no) AS last_cycle,
               coalesce(max(cycle_no - previous - 1), 0) AS longest_gap,
               count(*) FILTER ({format_columns("{0} IS NULL", RAW_FEATURES, " OR ")}) AS n_incomplete
        FROM (
            SELECT *, lag(cycle_no) OVER (PARTITION BY unit ORDER BY cycle_no) AS previous
            FROM {distinct(f"{split}_cycles")})
        GROUP BY unit
    ) USING (unit)
    JOIN (
        SELECT unit, count(*) FILTER ({format_columns("{0} IS NOT NULL", FEATURES, " AND ")}) AS n_usable
        FROM {rolling_features_sql(distinct(f"{split}_cycles"))} GROUP BY unit
    ) USING (unit)"""


HISTORY_QUALITY = f"{_history_quality('train')} UNION ALL {_history_quality('test')}"

SENSOR_FAULTS = f"""
WITH limits AS (
    SELECT name, 5 * if(min(value) = max(value), 1, stddev_pop(value)) AS jump
    FROM {unpivot_sql(_LABELLED_STORED_ROWS, SELECTED_SENSORS)} GROUP BY name),
readings AS (
    SELECT *, value - lag(value) OVER in_order AS from_before, value - lead(value) OVER in_order AS from_after,
           count(value) OVER last_ten = 10 AND min(value) OVER last_ten = max(value) OVER last_ten AS is_stuck
    FROM {unpivot_sql(distinct("test_cycles"), SELECTED_SENSORS)}
    WINDOW in_order AS (PARTITION BY unit, name ORDER BY cycle_no),
           last_ten AS (PARTITION BY unit, name ORDER BY cycle_no ROWS 9 PRECEDING))
SELECT unit, name AS sensor, count(*) FILTER (is_stuck) AS n_stuck,
       count(*) FILTER (from_before * from_after > 0 AND least(abs(from_before), abs(from_after)) > jump) AS n_spikes
FROM readings LEFT JOIN limits USING (name)
GROUP BY ALL HAVING n_stuck + n_spikes > 0
"""

TRUTH_ALIGNMENT = f"""
SELECT unit, last_cycle, rul, last_cycle + rul AS lifetime,
       CASE WHEN last_cycle IS NULL THEN 'no_history'
            WHEN unit NOT IN (SELECT unit FROM test_truth) THEN 'no_truth'
            WHEN rul IS NULL THEN 'null_truth'
            ELSE 'matched' END AS status
FROM {max_cycle_sql("test_cycles")} FULL JOIN test_truth USING (unit)
"""

FEATURE_DRIFT = f"""
WITH fleets AS (
    SELECT *, true AS in_train FROM {clean_readings_sql("train_cycles")}
    UNION ALL SELECT *, false FROM {clean_readings_sql("test_cycles")}),
sided AS (
    SELECT name, value, if(in_train, value, NULL) AS train, if(in_train, NULL, value) AS test
    FROM {unpivot_sql("fleets", RAW_FEATURES)}),
shares AS (
    SELECT *, count(train) OVER so_far / nullif(count(train) OVER whole, 0)
              - count(test) OVER so_far / nullif(count(test) OVER whole, 0) AS gap
    FROM sided WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY value))
SELECT name AS feature, count(train) AS n_train, count(test) AS n_test,
       avg(train) AS train_mean, avg(test) AS test_mean, max(abs(gap)) AS ks
FROM shares GROUP BY name
"""

DEGRADATION_CURVES = f"""
SELECT name AS sensor, rul_capped, count(*) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS std_value
FROM {unpivot_sql(_LABELLED_DISTINCT_CYCLES, SELECTED_SENSORS)} WHERE value IS NOT NULL GROUP BY ALL
"""

MACHINE_TRENDS = f"""
SELECT unit, name AS sensor, count(value) AS n_values,
       if(count(value) > 1, regr_slope(value, cycle_no), NULL) AS slope,
       {_correlation("value", "rul")} AS rul_corr
FROM {unpivot_sql(_LABELLED_DISTINCT_CYCLES, SELECTED_SENSORS)} GROUP BY ALL
"""


def _window_correlations(size: int) -> str:
    return f"""
    SELECT {size} AS window_size, name AS sensor, count(level) AS n_windows,
           {_correlation("level", "rul_capped")} AS mean_corr,
           {_correlation("noise", "rul_capped")} AS std_corr
    FROM (
        SELECT name, rul_capped,
               CASE WHEN count(value) OVER w < {size} THEN NULL
                    WHEN min(value) OVER w = max(value) OVER w THEN value
                    ELSE avg(value) OVER w END AS level,
               CASE WHEN count(value) OVER w < {size} THEN NULL
                    WHEN min(value) OVER w = max(value) OVER w THEN 0
                    ELSE stddev_samp(value) OVER w END AS noise
        FROM {unpivot_sql(_LABELLED_DISTINCT_CYCLES, SELECTED_SENSORS)}
        WINDOW w AS (PARTITION BY unit, name ORDER BY cycle_no ROWS {size - 1} PRECEDING))
    GROUP BY name"""


WINDOW_SIZE_SWEEP = " UNION ALL ".join(map(_window_correlations, (10, 30, 90)))

SURVIVAL_CURVE = f"""
WITH machines AS (FROM {max_cycle_sql("train_cycles")} UNION ALL FROM {max_cycle_sql("test_cycles")}),
failures AS (SELECT last_cycle AS age, count(*) AS n_failed FROM {max_cycle_sql("train_cycles")} GROUP BY ALL)
SELECT *, product(1 - n_failed / n_at_risk) OVER (ORDER BY age) AS survival
FROM (
    SELECT age, (SELECT count(*) FROM machines WHERE last_cycle >= age) AS n_at_risk, n_failed FROM failures)
"""

ESTIMATES_FROM_AGE = f"""
SELECT running.unit, running.last_cycle AS age, count(peer.unit) AS n_peers,
       avg(peer.last_cycle - running.last_cycle) AS prediction, rul
FROM {max_cycle_sql("test_cycles")} running
LEFT JOIN {max_cycle_sql("train_cycles")} peer ON peer.last_cycle >= running.last_cycle
LEFT JOIN test_truth ON test_truth.unit = running.unit
GROUP BY ALL
"""

REDUNDANT_SENSOR_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT sensor_a, sensor_b FROM ({CORRELATION_MATRIX})
    WHERE sensor_a = sensor_b OR abs(correlation) >= 0.7),
reach AS (
    SELECT sensor_a AS sensor, sensor_b AS other FROM links
    UNION SELECT sensor, sensor_b FROM reach JOIN links ON sensor_a = other)
SELECT sensor, (SELECT count(*) - 1 FROM links WHERE sensor_a = sensor)::INT AS n_links,
       arg_min(other, other[2:]::INT) AS group_name, count(*)::INT AS group_size
FROM reach GROUP BY sensor
"""

PROFILE_REPORT = f"""
SELECT 'shape' AS section, unnest(['rows', 'columns', 'units']) AS item,
       unnest([count(*), 27, count(DISTINCT unit)])::DOUBLE AS stat_value
FROM train_cycles
UNION ALL
SELECT 'lifetime', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n_units, mean_life, std_life, min_life, p25, p50, p75, max_life])
FROM ({LIFETIME_SUMMARY})
UNION ALL SELECT 'variance', sensor, variance FROM ({VARIANCE_RANKING})
UNION ALL SELECT 'rul_corr', sensor, correlation FROM ({RUL_CORRELATION_RANKING})
UNION ALL SELECT 'sensor_corr', sensor_a || ':' || sensor_b, correlation FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 'histogram', bin_no::VARCHAR, n_rows FROM ({RUL_HISTOGRAM})
"""
