"""Column groups, modelling defaults and input table schemas."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetlife.errors import UsageError

# Default key columns that identify a unit (machine). Jobs can use a different key.
UNIT_KEY = ("unit",)

# Per-cycle reading columns in file order: three operating settings, then 21 sensors.
SETTINGS = ("os1", "os2", "os3")
SENSORS = tuple(f"s{number}" for number in range(1, 22))
READINGS = SETTINGS + SENSORS

# Sensors known to carry no degradation signal. Models exclude them regardless of their values.
EXCLUDED_SENSORS = ("s1", "s5", "s6", "s10", "s16", "s18", "s19")
SELECTED_SENSORS = tuple(sensor for sensor in SENSORS if sensor not in EXCLUDED_SENSORS)
RAW_FEATURES = SETTINGS + SELECTED_SENSORS

# Cap for remaining useful life (RUL) labels, in cycles. Degradation is not observable further from failure.
RUL_CAP = 125


def validate_sensors(names: Collection[str]) -> tuple[str, ...]:
    """Return the given sensors in numeric order. Raise `UsageError` if any name is unknown."""
    if unknown := sorted(set(names) - set(SENSORS)):
        raise UsageError(
            f"unknown sensors: {', '.join(unknown)}; the sensors are {SENSORS[0]} to {SENSORS[-1]}"
        )
    return tuple(sensor for sensor in SENSORS if sensor in names)


def get_sensors_excluding(excluded: Collection[str]) -> tuple[str, ...]:
    """Return all sensors except those in `excluded`."""
    return validate_sensors(set(SENSORS) - set(validate_sensors(excluded)))


@dataclass(frozen=True)
class FeatureSpec:
    """Feature definition: passthrough settings plus each sensor's rolling mean and standard deviation."""

    window: int = 30
    sensors: tuple[str, ...] = SELECTED_SENSORS
    settings: tuple[str, ...] = SETTINGS

    def __post_init__(self) -> None:
        if self.window < 2:
            raise UsageError(
                f"a rolling window needs at least 2 rows, got {self.window}"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        """Input columns required to compute the features."""
        return self.settings + self.sensors

    @property
    def names(self) -> tuple[str, ...]:
        """Feature column names, in the order used by both training and scoring."""
        rolling_columns = (
            f"{sensor}_{statistic}"
            for sensor in self.sensors
            for statistic in ("mean", "std")
        )
        return (*self.settings, *rolling_columns)


DEFAULT_FEATURES = FeatureSpec()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING_TYPES = dict.fromkeys(READINGS, DoubleType())

CYCLES_SCHEMA = _table(unit=LongType(), cycle_no=LongType(), **_READING_TYPES)
TRUTH_SCHEMA = _table(unit=LongType(), rul=LongType())
TELEMETRY_LINES_SCHEMA = _table(
    set_id=LongType(),
    file_kind=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
TRUTH_LINES_SCHEMA = _table(
    set_id=LongType(), line_no=LongType(), line_text=StringType()
)
FEED_SCHEMA = _table(
    msg_id=LongType(),
    unit=LongType(),
    cycle_no=LongType(),
    sent_at=TimestampType(),
    received_at=TimestampType(),
    **_READING_TYPES,
)
FAILURE_NOTICES_SCHEMA = _table(
    notice_id=LongType(), unit=LongType(), reported_at=TimestampType()
)
FORECAST_LOG_SCHEMA = _table(
    forecast_id=LongType(),
    run_id=LongType(),
    unit=LongType(),
    cycle_no=LongType(),
    prediction=DoubleType(),
)
FORECAST_RUNS_SCHEMA = _table(
    run_id=LongType(),
    run_name=StringType(),
    rul_cap=LongType(),
    prior_run_id=LongType(),
)
MODEL_NODES_SCHEMA = _table(
    model_name=StringType(),
    tree_no=LongType(),
    node_no=LongType(),
    tree_weight=DoubleType(),
    is_leaf=BooleanType(),
    feature=StringType(),
    threshold=DoubleType(),
    left_no=LongType(),
    right_no=LongType(),
    missing_left=BooleanType(),
    leaf_value=DoubleType(),
    cover=LongType(),
)
