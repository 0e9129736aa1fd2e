"""Apply a tree ensemble to a feature table. Scoring is a narrow transformation and needs no shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.arrays import arrow_to_matrix
from fleetlife.functions.expressions import all_not_null, clip_upper, count_nulls
from fleetlife.functions.trees import TreeEnsemble
from fleetlife.operators.columns import append_null_row
from fleetlife.operators.ordering import get_top_n


def model_output(model: TreeEnsemble) -> Column:
    """Return the model's uncapped prediction as a column. Missing features take each split's default branch."""

    @F.arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        return pa.array(model.predict(arrow_to_matrix(features)))

    return predict(*model.features)


def with_prediction(
    df: DataFrame, model: TreeEnsemble | None, cap: int | None = None
) -> DataFrame:
    """Add `raw_prediction` and the capped `prediction`. Both are null if `model` is None."""
    raw_prediction = (
        F.lit(None).cast("double") if model is None else model_output(model)
    )
    return df.withColumn("raw_prediction", raw_prediction).withColumn(
        "prediction", clip_upper("raw_prediction", cap)
    )


def score_machines(
    latest_features: DataFrame, model: TreeEnsemble, cap: int | None
) -> DataFrame:
    """Return each machine's raw and capped predictions and its number of missing features."""
    n_missing = count_nulls(model.features).alias("n_missing")
    scored = with_prediction(latest_features, model, cap)
    return scored.select("unit", "cycle_no", n_missing, "raw_prediction", "prediction")


def score_cycles(
    features: DataFrame, model: TreeEnsemble, cap: int | None
) -> DataFrame:
    """Return each cycle's capped prediction and whether all of its features are non-null."""
    is_complete = all_not_null(model.features).alias("is_complete")
    return with_prediction(features, model, cap).select(
        "unit", "cycle_no", is_complete, "prediction"
    )


def prediction_spread(
    df: DataFrame, model: TreeEnsemble, keys: Sequence[str]
) -> DataFrame:
    """Return each row's `prediction` and `tree_std`, the population standard deviation of per-tree predictions."""

    @F.arrow_udf("prediction double, tree_std double")
    def predict_with_std(*features: pa.Array) -> pa.Array:
        leaf_values = np.array(list(model.leaf_values(arrow_to_matrix(features))))
        columns = [
            pa.array(model.weights @ leaf_values),
            pa.array(leaf_values.std(axis=0)),
        ]
        return pa.StructArray.from_arrays(columns, ["prediction", "tree_std"])

    return df.select(*keys, predict_with_std(*model.features).alias("vote")).select(
        *keys, "vote.*"
    )


def soonest_failures(predictions: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` machines with the lowest prediction, rounded to 6 decimals; ties go to the lower unit."""
    rounded = predictions.selectExpr(
        "unit", "cycle_no", "round(prediction, 6) as prediction"
    )
    return get_top_n(rounded, n, ["prediction", "unit"]).select(
        "rank_no", *rounded.columns
    )


def staged_error(
    df: DataFrame, model: TreeEnsemble, cap: int | None = None
) -> DataFrame:
    """Compute RMSE and MAE against `rul` for the ensemble truncated after each tree, in a single pass."""
    upper_bound = np.inf if cap is None else cap

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(model.weights)))
        for batch in batches:
            values = arrow_to_matrix(batch.filter(batch["rul"].is_valid()).columns)
            labels = np.minimum(values[0], upper_bound)
            predictions = 0.0
            for tree_idx, leaf_values in enumerate(model.leaf_values(values[1:])):
                predictions = predictions + model.weights[tree_idx] * leaf_values
                abs_error = np.abs(np.minimum(predictions, upper_bound) - labels)
                sums[:, tree_idx] += (
                    len(abs_error),
                    abs_error.sum(),
                    abs_error @ abs_error,
                )
        yield pa.record_batch(
            [model.tree_numbers, *sums], names=["tree_no", "n", "absolute", "squared"]
        )

    return (
        append_null_row(df.select("rul", *model.features))
        .mapInArrow(
            sum_errors, "tree_no long, n double, absolute double, squared double"
        )
        .groupBy("tree_no")
        .agg(
            F.expr("bigint(sum(n)) as n_scored"),
            F.expr("sqrt(try_divide(sum(squared), sum(n))) as rmse"),
            F.expr("try_divide(sum(absolute), sum(n)) as mae"),
        )
    )
