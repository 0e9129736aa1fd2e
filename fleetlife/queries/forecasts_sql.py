"""DuckDB reference SQL for the queries in `forecasts`."""

from fleetlife.queries.features_sql import SERVICE_CYCLE_LABELS
from fleetlife.queries.shared_sql import cap_sql, max_cycle_sql

_LATEST_PREDICTIONS = """(
    SELECT * FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY run_id, unit, cycle_no ORDER BY forecast_id DESC) = 1
        AND isfinite(prediction))"""

EVALUATION_PAIRS = f"""
SELECT run_id, unit, rul_cap, {cap_sql("rul", "rul_cap")} AS rul,
       {cap_sql("prediction", "rul_cap")} AS prediction
FROM {_LATEST_PREDICTIONS}
JOIN {max_cycle_sql("test_cycles")} USING (unit) JOIN test_truth USING (unit) JOIN forecast_runs USING (run_id)
WHERE cycle_no = last_cycle AND test_truth.rul IS NOT NULL
"""

RUN_METRICS = f"""
SELECT run_id, count(unit) AS n_scored,
       (SELECT count(DISTINCT unit) FROM test_cycles) - count(unit) AS n_unscored,
       sqrt(avg(pow(prediction - rul, 2))) AS rmse, avg(abs(prediction - rul)) AS mae,
       CASE WHEN count(unit) < 2 THEN NULL
            WHEN min(rul) = max(rul) THEN bool_and(prediction = rul)::DOUBLE
            ELSE 1 - avg(pow(prediction - rul, 2)) / var_pop(rul) END AS r2
FROM forecast_runs LEFT JOIN ({EVALUATION_PAIRS}) USING (run_id) GROUP BY run_id
"""

PARITY_SERIES = f"""
SELECT run_id, unit, row_number() OVER (PARTITION BY run_id ORDER BY unit) - 1 AS position_no,
       rul, prediction, abs(prediction - rul) AS abs_error,
       max(greatest(rul, prediction)) OVER (PARTITION BY run_id) AS line_end
FROM ({EVALUATION_PAIRS})
"""

BEST_WORST_CASES = f"""
SELECT * FROM (
    SELECT run_id, unnest(['best', 'worst']) AS case_kind, unit, rul, prediction, abs_error
    FROM ({PARITY_SERIES}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, case_kind ORDER BY if(case_kind = 'best', abs_error, -abs_error), unit)
"""

GOAL_COMPARISON = f"""
WITH runs AS MATERIALIZED (SELECT * FROM forecast_runs JOIN ({RUN_METRICS}) USING (run_id))
SELECT run.run_id, run.rmse, run.r2, run.rmse < 25 AS meets_rmse, run.r2 > 0.6 AS meets_r2,
       earlier.rmse AS prior_rmse, earlier.rmse - run.rmse AS improvement,
       if(earlier.run_id IS NULL, NULL, run.rul_cap IS DISTINCT FROM earlier.rul_cap) AS caps_differ
FROM runs run LEFT JOIN runs earlier ON earlier.run_id = run.prior_run_id
"""

LIKE_FOR_LIKE = f"""
WITH pairs AS MATERIALIZED ({EVALUATION_PAIRS}),
errors AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, least(a.rul_cap, b.rul_cap) AS common_cap,
           abs(least(a.prediction, common_cap) - least(a.rul, common_cap)) AS error_a,
           abs(least(b.prediction, common_cap) - least(b.rul, common_cap)) AS error_b
    FROM pairs a JOIN pairs b ON a.unit = b.unit AND a.run_id < b.run_id)
SELECT run_a, run_b, common_cap, count(*) AS n_units,
       sqrt(avg(error_a * error_a)) AS rmse_a, sqrt(avg(error_b * error_b)) AS rmse_b,
       count(*) FILTER (error_a < error_b) AS wins_a, count(*) FILTER (error_b < error_a) AS wins_b
FROM errors GROUP BY ALL
"""

ERROR_BY_HORIZON = f"""
SELECT run_id, (25 * floor(rul_capped / 25))::BIGINT AS band_start, count(*) AS n_forecasts,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT *, {cap_sql("prediction")} - rul_capped AS miss
    FROM {_LATEST_PREDICTIONS} JOIN ({SERVICE_CYCLE_LABELS}) USING (unit, cycle_no) WHERE rul IS NOT NULL)
GROUP BY ALL
"""

ALERT_QUALITY = f"""
SELECT run_id, horizon, count(*) FILTER (is_due AND is_alert) AS n_caught,
       count(*) FILTER (is_due) - n_caught AS n_missed, count(*) FILTER (is_alert) - n_caught AS n_false_alarms,
       avg(is_due::INT) FILTER (is_alert) AS alert_precision, avg(is_alert::INT) FILTER (is_due) AS alert_recall
FROM (
    SELECT *, rul <= horizon AS is_due, prediction <= horizon AS is_alert
    FROM (SELECT *, unnest([15, 30, 60]) AS horizon FROM ({EVALUATION_PAIRS})))
GROUP BY run_id, horizon
"""

LIVE_RUN_METRICS = f"""
SELECT run_id, count(*) AS n_scored, sqrt(avg(pow(prediction - rul, 2))) AS rmse,
       avg(abs(prediction - rul)) AS mae, avg(prediction - rul) AS bias
FROM ({EVALUATION_PAIRS}) GROUP BY run_id
"""
