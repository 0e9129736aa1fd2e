"""Queries for labels, features, and the training and scoring datasets."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import datasets, histories, labels
from fleetlife.operators.columns import missing_as_null, select_readings
from fleetlife.operators.rolling import rolling_features
from fleetlife.operators.scaling import Scaler, feature_scales
from fleetlife.queries.catalog import Catalog
from fleetlife.schema import RAW_FEATURES, READINGS
from fleetlife.sources.outputs import JobOutput
from fleetlife.storage import materialize, create_temp_dir


def unit_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each failed machine's lifetime: its maximum cycle number, not its row count."""
    return histories.last_cycles(Catalog(spark, sf_dir)["train_cycles"], "lifetime")


def rul_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every cycle of the failed machines with uncapped and capped remaining useful life (RUL)."""
    cycles = Catalog(spark, sf_dir)["train_cycles"].select("unit", "cycle_no")
    return labels.with_capped_rul(labels.label_cycles(cycles))


def service_cycle_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every cycle of the in-service machines with uncapped and capped ground-truth RUL."""
    catalog = Catalog(spark, sf_dir)
    return labels.with_capped_rul(
        labels.label_service_cycles(catalog["test_cycles"], catalog["test_truth"])
    )


def raw_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the settings, selected sensors and RUL for every cycle of the failed machines."""
    return datasets.build_raw_training_set(Catalog(spark, sf_dir)["train_cycles"])


def standardized_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize all training cycles and each test machine's last cycle using stored training statistics."""
    catalog = Catalog(spark, sf_dir)
    train = materialize(
        histories.deduplicate_cycles(
            select_readings(catalog["train_cycles"], RAW_FEATURES)
        )
    )
    test = histories.last_rows(select_readings(catalog["test_cycles"], RAW_FEATURES))
    with JobOutput(spark, create_temp_dir(spark, "scales")).publish() as version:
        scaler = Scaler.from_table(
            version.write("scales", feature_scales(train, RAW_FEATURES))
        )
    return scaler.transform(datasets.union_splits(train, test))


def rolling_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the settings and the selected sensors' rolling mean and standard deviation per in-service cycle."""
    return rolling_features(Catalog(spark, sf_dir)["test_cycles"]).drop("last_cycle")


def training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labelled rows with no missing rolling features. `DEFAULT_FEATURES.names` gives the feature order."""
    return datasets.build_training_set(Catalog(spark, sf_dir)["train_cycles"])


def scoring_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each in-service machine's latest features, in training column order, with its ground-truth RUL."""
    catalog = Catalog(spark, sf_dir)
    return datasets.build_scoring_set(catalog["test_cycles"], catalog["test_truth"])


def last_cycle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full rows for each in-service machine's latest cycle, including ties."""
    return missing_as_null(
        histories.rows_at_last_cycle(Catalog(spark, sf_dir)["test_cycles"])
    )


def last_valid_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last non-missing value of every reading for each in-service machine."""
    return histories.last_valid_values(
        missing_as_null(Catalog(spark, sf_dir)["test_cycles"]), READINGS
    )
