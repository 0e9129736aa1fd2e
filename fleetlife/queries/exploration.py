"""Queries for exploratory analysis and data quality audits before modelling."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import audits, distributions, lifetimes, linear, sensors
from fleetlife.operators.columns import with_summary
from fleetlife.operators.datasets import union_splits
from fleetlife.operators.scaling import Scaler, feature_scales
from fleetlife.plans.profile import run_profile
from fleetlife.queries.catalog import Catalog
from fleetlife.schema import SELECTED_SENSORS
from fleetlife.storage import create_temp_dir


def _failed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Catalog(spark, sf_dir)["train_cycles"]


def _load_both_fleets(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return _failed(spark, sf_dir), Catalog(spark, sf_dir)["test_cycles"]


def fleet_profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profiling job on the failed machines and return its statistics as one table."""
    return run_profile(
        spark,
        Catalog(spark, sf_dir).path("train_cycles"),
        create_temp_dir(spark, "profile"),
    )


def labelled_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five labelled rows, each with the shape of the labelled table."""
    failed = _failed(spark, sf_dir)
    return with_summary(
        distributions.labelled_preview(failed), distributions.table_shape(failed)
    )


def lifetime_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of failed machine lifetimes."""
    return lifetimes.lifetime_summary(_failed(spark, sf_dir))


def sensor_variance_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all sensors by variance to identify uninformative ones."""
    return sensors.variance_ranking(_failed(spark, sf_dir))


def sensor_rul_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all sensors by their correlation with uncapped remaining useful life (RUL)."""
    return sensors.rul_correlation_ranking(_failed(spark, sf_dir))


def sensor_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations across the failed machines."""
    return sensors.correlation_matrix(_failed(spark, sf_dir))


def rul_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count labelled rows in 30 equal-width bins of uncapped RUL."""
    return distributions.rul_histogram(
        distributions.rul_frequencies(_failed(spark, sf_dir))
    )


def rul_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of uncapped RUL, scaled to overlay the histogram."""
    return distributions.rul_density(
        distributions.rul_frequencies(_failed(spark, sf_dir))
    )


def constant_sensor_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify constant sensors and compare them with the fixed exclusion list."""
    return audits.audit_constant_sensors(_failed(spark, sf_dir))


def approx_sensor_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of every sensor in both fleets."""
    return union_splits(
        *map(distributions.approximate_quantiles, _load_both_fleets(spark, sf_dir))
    )


def history_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicates, gaps, missing readings and usable cycles for every history in both fleets."""
    return audits.audit_history_quality(
        union_splits(*_load_both_fleets(spark, sf_dir)), by=("split", "unit")
    )


def sensor_fault_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stuck or spiking selected sensors per in-service machine, using the training standard deviations."""
    failed, in_service = _load_both_fleets(spark, sf_dir)
    scales = Scaler.from_table(feature_scales(failed, SELECTED_SENSORS)).scales
    return audits.audit_sensor_faults(
        in_service, {sensor: scale for sensor, (_, scale) in scales.items()}
    )


def truth_alignment_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join in-service machines to their ground truth by key and classify each mismatch."""
    catalog = Catalog(spark, sf_dir)
    return audits.audit_truth_alignment(catalog["test_cycles"], catalog["test_truth"])


def train_test_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each raw feature's distribution drift between the training and in-service data."""
    return distributions.feature_drift(*_load_both_fleets(spark, sf_dir))


def degradation_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each selected sensor's mean and standard deviation by RUL."""
    return sensors.degradation_curves(_failed(spark, sf_dir))


def unit_sensor_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each selected sensor's trend per failed machine, which pooled correlation can hide."""
    return sensors.machine_trends(_failed(spark, sf_dir))


def window_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate rolling features with capped RUL for windows of 10, 30 and 90 rows."""
    return sensors.window_size_sweep(_failed(spark, sf_dir))


def fleet_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve, treating in-service machines as right-censored."""
    return lifetimes.survival_curve(*_load_both_fleets(spark, sf_dir))


def age_only_rul(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate RUL from age alone, as a baseline for sensor-based models."""
    estimates = lifetimes.estimate_from_age(*_load_both_fleets(spark, sf_dir))
    return estimates.join(Catalog(spark, sf_dir)["test_truth"], "unit", "left")


def sensor_redundancy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group highly correlated sensors."""
    return linear.group_correlated_sensors(_failed(spark, sf_dir))


def forward_sensor_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select informative sensors by forward feature selection."""
    return linear.forward_selection(_failed(spark, sf_dir))


def rul_cap_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare six candidate RUL caps by how well the selected sensors explain the capped RUL."""
    return linear.cap_sweep(_failed(spark, sf_dir))


def health_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every in-service cycle onto the first principal component of the selected sensors."""
    return linear.health_index(*_load_both_fleets(spark, sf_dir))
