"""Queries that score data with stored models and explain their predictions."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.trees import TreeEnsemble
from fleetlife.operators import attribution, scoring
from fleetlife.operators.columns import select_readings
from fleetlife.operators.datasets import build_scoring_set
from fleetlife.operators.evaluation import cap_rul_and_prediction
from fleetlife.operators.histories import deduplicate_cycles
from fleetlife.operators.rolling import latest_features, rolling_features
from fleetlife.queries.catalog import Catalog
from fleetlife.schema import RAW_FEATURES
from fleetlife.sources.models import fetch_model_nodes


def score_latest_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each in-service unit's latest features with the stored boosted model."""
    catalog = Catalog(spark, sf_dir)
    model = catalog.boosted_model()
    return scoring.score_machines(
        latest_features(catalog["test_cycles"]), model.trees, model.cap
    )


def score_all_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every in-service cycle with the stored boosted model, using that cycle's features."""
    catalog = Catalog(spark, sf_dir)
    model = catalog.boosted_model()
    return scoring.score_cycles(
        rolling_features(catalog["test_cycles"]), model.trees, model.cap
    )


def forest_score_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored forest's prediction and standard deviation across trees for every in-service cycle."""
    catalog = Catalog(spark, sf_dir)
    forest = TreeEnsemble(
        fetch_model_nodes(catalog["model_nodes"], "forest_raw"), RAW_FEATURES
    )
    cycles = deduplicate_cycles(select_readings(catalog["test_cycles"], RAW_FEATURES))
    return scoring.prediction_spread(cycles, forest, ["unit", "cycle_no"])


def shortest_life_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 in-service units with the lowest RUL predicted by the stored boosted model."""
    return scoring.soonest_failures(score_latest_cycle(spark, sf_dir))


def staged_boost_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored boosted model's test error after each stage, to help choose the number of trees."""
    catalog = Catalog(spark, sf_dir)
    model = catalog.boosted_model()
    scoring_set = build_scoring_set(catalog["test_cycles"], catalog["test_truth"])
    return scoring.staged_error(scoring_set, model.trees, model.cap)


def shap_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored boosted model's SHAP values for each unit and feature."""
    catalog = Catalog(spark, sf_dir)
    return attribution.attributions(
        latest_features(catalog["test_cycles"]), catalog.boosted_model().trees
    )


def shap_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored boosted model's top 20 features by mean absolute SHAP value."""
    return attribution.feature_importance(shap_values(spark, sf_dir))


def shap_by_feature_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average SHAP values by feature decile, to show how low and high values affect the prediction."""
    return attribution.effect_by_decile(shap_values(spark, sf_dir))


def worst_case_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributing features for each of the stored boosted model's ten largest errors."""
    catalog = Catalog(spark, sf_dir)
    model = catalog.boosted_model()
    scoring_set = build_scoring_set(catalog["test_cycles"], catalog["test_truth"])
    scored_df = cap_rul_and_prediction(
        scoring.with_prediction(scoring_set, model.trees), model.cap
    )
    return attribution.explain_worst(scored_df, model.trees)
