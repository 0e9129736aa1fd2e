"""Queries that evaluate logged predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import evaluation, forecasts
from fleetlife.queries.catalog import Catalog
from fleetlife.storage import create_temp_dir
from fleetlife.streaming.boards import RunMetricsJob


def _pairs(catalog: Catalog) -> DataFrame:
    eval_points = forecasts.evaluation_points(
        catalog["test_cycles"], catalog["test_truth"]
    )
    return forecasts.join_with_truth(
        catalog["forecast_log"], eval_points, catalog["forecast_runs"]
    )


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 of each run's last-cycle predictions, using that run's RUL cap."""
    catalog = Catalog(spark, sf_dir)
    return forecasts.run_metrics(
        _pairs(catalog), catalog["forecast_runs"], catalog["test_cycles"]
    )


def prediction_parity_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's actual and predicted RUL in unit order, for the parity plots."""
    return evaluation.parity_series(_pairs(Catalog(spark, sf_dir)), ["run_id"])


def best_worst_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the units with the smallest and largest absolute error in each run."""
    return evaluation.best_and_worst(_pairs(Catalog(spark, sf_dir)), ["run_id"])


def run_goal_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run with the accuracy goals and with its prior run."""
    catalog = Catalog(spark, sf_dir)
    return forecasts.compare_runs_to_goals(_pairs(catalog), catalog["forecast_runs"])


def like_for_like_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare runs pairwise on their shared units, using a common RUL cap."""
    return forecasts.compare_runs_pairwise(_pairs(Catalog(spark, sf_dir)))


def error_by_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's error and bias, bucketed by cycles to failure."""
    catalog = Catalog(spark, sf_dir)
    return forecasts.error_by_horizon(
        catalog["forecast_log"], catalog["test_cycles"], catalog["test_truth"]
    )


def rmse_bootstrap_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's RMSE, to distinguish improvement from sampling noise."""
    return evaluation.bootstrap_rmse(_pairs(Catalog(spark, sf_dir)), ["run_id"])


def maintenance_alert_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's detected failures, missed failures and false alarms at three horizons."""
    return evaluation.alert_quality(_pairs(Catalog(spark, sf_dir)), ["run_id"])


def stream_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the forecast log as a stream and return each run's final error metrics."""
    catalog = Catalog(spark, sf_dir)
    static_tables = (
        catalog["forecast_runs"],
        catalog["test_cycles"],
        catalog["test_truth"],
    )
    return RunMetricsJob(
        catalog.stream("forecast_log"),
        *static_tables,
        create_temp_dir(spark, "metrics")
    ).catch_up()
