"""Linear sensor analysis: correlated groups, forward selection, RUL cap tuning and a health index.

Spark aggregates the rows into a matrix with one entry per column pair; the driver processes only that matrix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import clip_upper
from fleetlife.operators.columns import select_readings
from fleetlife.operators.histories import deduplicate_cycles
from fleetlife.operators.labels import label_cycles, with_capped_rul
from fleetlife.operators.moments import joint_moments, pairwise_moments
from fleetlife.schema import SELECTED_SENSORS, RUL_CAP, SENSORS

# Results within this relative tolerance are tied; ties go to the first sensor.
_TIE_TOLERANCE = 1e-9
# An unexplained variance fraction below this threshold is treated as rounding error.
_NOISE_TOLERANCE = 1e-12

_STEPS_SCHEMA = pa.schema(
    {
        "step_no": pa.int32(),
        "sensor": pa.string(),
        "rmse": pa.float64(),
        "n_rows": pa.int64(),
    }
)


def group_correlated_sensors(
    cycles: DataFrame, sensors: Sequence[str] = SENSORS, min_correlation: float = 0.7
) -> DataFrame:
    """Group strongly correlated sensors into connected components, each named after its first sensor."""
    pairs = pairwise_moments(cycles, sensors)
    edges = (
        pairs.filter("a != b")
        .filter(F.abs("correlation") >= min_correlation)
        .select("a", "b")
        .toArrow()
    )
    adjacency = np.zeros((len(sensors), len(sensors)), dtype=bool)
    adjacency[edges["a"].to_numpy(), edges["b"].to_numpy()] = True
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(sensors), dtype=bool), len(sensors)
    )
    groups = {
        "sensor": list(sensors),
        "n_links": adjacency.sum(axis=1, dtype=np.int32),
        "group_name": [sensors[first_idx] for first_idx in reachable.argmax(axis=1)],
        "group_size": reachable.sum(axis=1, dtype=np.int32),
    }
    return cycles.sparkSession.createDataFrame(pa.table(groups))


def forward_selection(
    failed: DataFrame,
    n_steps: int = len(SELECTED_SENSORS),
    sensors: Sequence[str] = SENSORS,
    cap: int | None = RUL_CAP,
) -> DataFrame:
    """At each step, select the sensor that most reduces the RMSE of a linear fit to the capped label.

    All fits share one pass over the data: each selected sensor is partialled out of the correlation matrix.
    """
    moments = joint_moments(
        with_capped_rul(label_cycles(failed), cap), [*sensors, "rul_capped"]
    )
    residual = moments.correlations.copy()
    candidates = [idx for idx in range(len(sensors)) if moments.deviations[idx] > 0]

    def partial_out(idx: int) -> np.ndarray:
        pivot = residual[idx]
        return (
            residual - np.outer(pivot, pivot) / pivot[idx]
            if pivot[idx] > _NOISE_TOLERANCE
            else residual
        )

    steps = []
    while candidates and len(steps) < n_steps:
        residual_variances = np.array([partial_out(idx)[-1, -1] for idx in candidates])
        errors = moments.deviations[-1] * np.sqrt(
            np.where(residual_variances > _NOISE_TOLERANCE, residual_variances, 0.0)
        )
        best = np.argmax(errors <= errors.min() * (1 + _TIE_TOLERANCE))
        selected = candidates.pop(best)
        residual = partial_out(selected)
        steps.append(
            dict(
                zip(
                    _STEPS_SCHEMA.names,
                    (len(steps) + 1, sensors[selected], errors[best], moments.n_rows),
                )
            )
        )
    return failed.sparkSession.createDataFrame(
        pa.Table.from_pylist(steps, _STEPS_SCHEMA)
    )


def cap_sweep(
    failed: DataFrame,
    caps: Sequence[int] = (50, 75, 100, 125, 150, 200),
    sensors: Sequence[str] = SELECTED_SENSORS,
) -> DataFrame:
    """For each `rul_cap`, compute the `r2` of a linear regression of the capped label on the sensors.

    `r2` peaks near the RUL at which degradation becomes detectable, which is where the cap should be set.
    It is null if the label is constant.
    """
    labels = {f"rul_{cap}": clip_upper("rul", cap) for cap in caps}
    moments = joint_moments(
        label_cycles(failed).withColumns(labels), [*sensors, *labels]
    )
    sensor_corr, label_corr = np.hsplit(
        moments.correlations[: len(sensors)], [len(sensors)]
    )
    weights = (
        np.linalg.pinv(sensor_corr, rtol=_NOISE_TOLERANCE, hermitian=True) @ label_corr
    )
    sweep = {
        "rul_cap": list(caps),
        "n_rows": [moments.n_rows] * len(caps),
        "r2": pa.array(
            (weights * label_corr).sum(axis=0),
            mask=moments.deviations[len(sensors) :] == 0,
        ),
    }
    return failed.sparkSession.createDataFrame(pa.table(sweep))


def health_index(
    failed: DataFrame, in_service: DataFrame, sensors: Sequence[str] = SELECTED_SENSORS
) -> DataFrame:
    """Project each in-service cycle onto the first principal component of the failed machines' sensors."""
    moments = joint_moments(
        deduplicate_cycles(select_readings(failed, sensors)), sensors
    )
    index_sql = "double(null)"
    if moments.deviations.any():
        component = np.linalg.eigh(moments.correlations).eigenvectors[:, -1]
        magnitudes = np.abs(component)
        component *= np.sign(
            component[np.argmax(magnitudes >= magnitudes.max() * (1 - _TIE_TOLERANCE))]
        )
        weights = component / np.where(moments.deviations > 0, moments.deviations, 1.0)
        index_sql = " + ".join(
            f"double('{weight}') * ({sensor} - double('{mean}'))"
            for sensor, mean, weight in zip(sensors, moments.means, weights)
        )
    projected = select_readings(in_service, sensors).selectExpr(
        "unit", "cycle_no", f"{index_sql} as index_value"
    )
    return deduplicate_cycles(projected)
