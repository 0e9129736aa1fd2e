"""Backtest job: compute a stored model's daily predictions using only the messages received by each day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions.expressions import all_not_null, clip_upper
from fleetlife.operators.evaluation import regression_metrics
from fleetlife.operators.feed import features_by_day
from fleetlife.operators.scoring import with_prediction
from fleetlife.schema import CYCLES_SCHEMA, FAILURE_NOTICES_SCHEMA, FEED_SCHEMA
from fleetlife.sources.models import RulModel
from fleetlife.sources.outputs import JobOutput
from fleetlife.sources.tables import read_table

_RESULT_COLUMNS = ("unit", "as_of_day", "cycle_no", "is_complete", "prediction", "rul")


def run_backtest(
    spark: SparkSession,
    model: RulModel,
    history_path: str,
    feed_path: str,
    notices_path: str,
    output_path: str,
) -> DataFrame:
    """Score each machine on every UTC day its messages were received, and evaluate against later failures.

    `rul` is set only for machines with a failure notice: their final cycle minus that day's last cycle, clipped
    to the model's cap. Publishes `estimates` with point-in-time features, and `metrics` per `as_of_day`, where
    the row with a null day holds the overall metrics. Returns the estimates without the feature columns.
    """
    features = features_by_day(
        read_table(spark, history_path, CYCLES_SCHEMA),
        read_table(spark, feed_path, FEED_SCHEMA),
        model.features,
    )
    failed_units = (
        read_table(spark, notices_path, FAILURE_NOTICES_SCHEMA)
        .selectExpr("unit", "true as has_failed")
        .distinct()
    )
    # Each machine has one row per day, so message volume cannot skew this window.
    remaining_cycles = F.max("cycle_no").over(Window.partitionBy("unit")) - F.col(
        "cycle_no"
    )
    labelled = features.join(failed_units, "unit", "left").withColumn(
        "rul", F.when(F.col("has_failed"), remaining_cycles)
    )
    derived_columns = {
        "rul": clip_upper("rul", model.cap),
        "is_complete": all_not_null(model.features.names),
    }
    scored = with_prediction(
        labelled.withColumns(derived_columns), model.trees, model.cap
    )
    with JobOutput(spark, output_path).publish() as version:
        estimates = version.write(
            "estimates", scored.select(*_RESULT_COLUMNS, *model.features.names)
        )
        daily_metrics = regression_metrics(estimates, ["as_of_day"])
        version.write(
            "metrics",
            daily_metrics.unionByName(
                regression_metrics(estimates), allowMissingColumns=True
            ),
        )
    return estimates.select(*_RESULT_COLUMNS)
